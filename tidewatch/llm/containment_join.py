"""Exact set containment join between token sets and templates (based on Xiao et al., WWW 2008).

Tokens are sorted by ascending frequency across all sets. A set and a template with enough overlap must share a
token in their prefixes, so only the prefixes are joined (prefix filtering). Length and positional filters then
prune candidate pairs with too few remaining tokens, and the rest are verified. The templates are passed as a
parameter and broadcast. The sets are never shuffled, so a frequent token or set cannot create a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence, Set
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import make_struct
from tidewatch.llm.frames import compute_once, flatten_struct
from tidewatch.operators.rows import unique_column_name


def containment_join(
    sets_df: DataFrame, templates: Sequence[Set[int]], threshold: float
) -> DataFrame:
    """Join each row to every template whose containment in the row's distinct `tokens` is at least `threshold`.

    Tokens are small non-negative integers; those not in any template are ignored. Adds the `template` index, the
    `containment` (fraction of the template's tokens found) and the `shared` tokens. `sets_df` is read twice.
    """
    if not 0 < threshold <= 1 or not templates or not all(templates):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and there must be templates, none of them empty"
        )
    tokens_by_rank = _sort_tokens_by_frequency(sets_df, max(map(max, templates)) + 1)
    ranks_by_token = np.argsort(tokens_by_rank).astype(np.int32)
    prefixes = _build_template_prefixes(
        [sorted(ranks_by_token[list(tokens)].tolist()) for tokens in templates],
        threshold,
    )
    min_overlap = min(entry["needed"] for entry in prefixes)
    temp_cols = [
        unique_column_name(base_name, sets_df)
        for base_name in ("ranks", "probe", "entry", "shared")
    ]
    ranks, probe, entry, shared = map(F.col, temp_cols)

    sorted_ranks = F.sort_array(
        F.array_compact(
            F.transform("tokens", lambda token: F.get(F.lit(ranks_by_token), token))
        )
    )
    prefix = F.slice(ranks, 1, F.greatest(F.size(ranks) - min_overlap + 1, F.lit(0)))
    probes = F.transform(
        prefix,
        lambda rank, position: make_struct(rank=rank, left=F.size(ranks) - position),
    )
    probes_df = compute_once(sets_df, temp_cols[0], sorted_ranks).withColumn(
        temp_cols[1], F.explode(probes)
    )

    index_df = sets_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(prefixes)
    ).select(F.struct("*").alias(temp_cols[2]))
    length_filter = F.size(ranks) >= entry["needed"]
    positional_filter = probe["left"] >= entry["needed"]
    candidates_df = probes_df.join(
        F.broadcast(index_df),
        (probe["rank"] == entry["rank"]) & length_filter & positional_filter,
    )

    # The join emits a pair once per shared prefix token. Deduplicate by keeping only the match on the first one.
    candidates_df = compute_once(
        candidates_df,
        temp_cols[3],
        F.array_intersect(ranks, entry["ranks"].cast("array<int>")),
    )
    verified_df = candidates_df.filter(
        (F.array_min(shared) == probe["rank"]) & (F.size(shared) >= entry["needed"])
    )
    match = make_struct(
        template=entry["template"].cast("int"),
        containment=F.size(shared) / F.size(entry["ranks"]),
        shared=F.transform(shared, lambda rank: F.lit(tokens_by_rank)[rank]),
    )
    return flatten_struct(
        verified_df.withColumn(temp_cols[3], match).drop(*temp_cols[:3]), temp_cols[3]
    )


def _sort_tokens_by_frequency(sets_df: DataFrame, n_tokens: int) -> np.ndarray:
    """Return the token ids below `n_tokens`, in ascending order of how many sets contain them."""
    tokens_df = sets_df.select(F.explode("tokens").alias("token")).filter(
        F.col("token").between(0, n_tokens - 1)
    )
    token_counts = tokens_df.groupBy("token").count().toArrow()
    frequency = np.zeros(n_tokens, np.int64)
    frequency[token_counts["token"].to_numpy()] = token_counts["count"].to_numpy()
    return np.argsort(frequency, kind="stable").astype(np.int32)


def _build_template_prefixes(
    templates: Sequence[list[int]], threshold: float
) -> list[dict]:
    """Build an index entry for each `rank` in each template's prefix, with the required overlap as `needed`."""
    entries = []
    for template_index, ranks in enumerate(templates):
        required_overlap = math.ceil(Fraction(str(threshold)) * len(ranks))
        prefix = ranks[: len(ranks) - required_overlap + 1]
        entries += [
            {
                "rank": rank,
                "template": template_index,
                "needed": required_overlap,
                "ranks": ranks,
            }
            for rank in prefix
        ]
    return entries
