"""Source mixing to target weights by Poisson resampling, using only built-in Spark functions.

A source's sampling rate is the mean number of copies per document needed to reach its target weight. Each
document's copy count is sampled independently from a hash, so no source has to be sorted or collected, and task
retries produce the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import bind_once, make_struct, text_or_empty
from tidewatch.llm.frames import join_as_struct, compute_once, flatten_struct
from tidewatch.operators.rows import alias_columns, unique_column_name
from tidewatch.session import materialize, get_shuffle_partitions


@dataclass(frozen=True)
class Mixture:
    """Target share of the output, in bytes, for each value of the `source` column.

    `weights` need not sum to one, and unlisted sources are excluded. If `weights` is omitted, each source is
    weighted by its size to the power 1 / `temperature`, which upsamples small sources relative to large ones.
    The expected output size is `epochs` times the input size.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    source: str = "source"
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.temperature <= 0
            or self.epochs < 0
            or any(weight < 0 for weight in (self.weights or {}).values())
        ):
            raise ValueError(
                "the temperature must be positive, and neither epochs nor weights may be negative"
            )

    def weight(self, source: Column, size: Column) -> Column:
        if self.weights is None:
            return F.pow(size, 1 / self.temperature)
        named_weights = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        weight_map = F.create_map(
            *(F.lit(item) for entry in named_weights.items() for item in entry)
        ).cast("map<string,double>")
        null_weight = float(self.weights.get(None, 0))
        return F.when(source.isNull(), null_weight).otherwise(
            F.zeroifnull(F.try_element_at(weight_map, source))
        )


def compute_sampling_rates(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return each `source` with its `size`, `target_share` and the sampling `rate` needed to reach that share.

    A document's size is its UTF-8 byte length plus one for the end of the document. Shares sum to one over the
    sources present in `docs`. If all of those sources have zero weight, all rates are zero.
    """
    by_source = docs.groupBy(F.col(mixture.source).cast("string").alias("source"))
    sizes_df = by_source.agg(F.sum(F.octet_length(text_or_empty()) + 1).alias("size"))
    sources_df = materialize(
        sizes_df.withColumn("weight", mixture.weight(F.col("source"), F.col("size")))
    )
    total_size, total_weight = sources_df.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (mixture.epochs * (total_size or 0)) / F.col("size")
    return sources_df.select(
        "source", "size", *alias_columns(target_share=share, rate=rate)
    )


def resample_documents(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Replicate each row by its sampled copy count and return the rows in a global pseudo-random order.

    Adds the source's `rate`, the row's `n_copies`, a zero-based `copy` index and the `shuffle_key` used for
    sorting, replacing existing columns with those names. Sampling depends only on the seed and the row's id,
    source and text, any of which may be null, so duplicate rows get the same copy count and shuffle keys. Null
    sources form their own group, null text is sized as empty, and empty input returns an empty DataFrame.
    """
    sample_col = unique_column_name("draw", docs)
    return flatten_struct(_replicate_and_shuffle(docs, sample_col, mixture), sample_col)


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the rows of `resample_documents` with only the original columns of `docs`, whatever their names."""
    sample_col = unique_column_name("draw", docs)
    return _replicate_and_shuffle(docs, sample_col, mixture).drop(sample_col)


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches `probability`.

    Terms are computed in log space because the first ones underflow for means in the hundreds. The search
    covers ten standard deviations, beyond which the tail probability is negligible at double precision.
    """

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        log_term = acc["log_term"] + F.log(mean / count)
        next_acc = make_struct(
            count=count, log_term=log_term, total=acc["total"] + F.exp(log_term)
        )
        return F.when(acc["total"] < probability, next_acc).otherwise(acc)

    counts = F.sequence(F.lit(1), (mean + 10 * F.sqrt(mean) + 20).cast("int"))
    return F.aggregate(
        counts,
        make_struct(count=F.lit(0), log_term=-mean, total=F.exp(-mean)),
        accumulate_cdf,
    )["count"]


def _replicate_and_shuffle(
    docs: DataFrame, sample_col: str, mixture: Mixture
) -> DataFrame:
    source_col = unique_column_name("source", docs)
    copy_col = unique_column_name("copy", docs)
    # Wrap the join key in an array so that null sources match.
    rates_df = compute_sampling_rates(docs, mixture).select(
        F.array("source").alias("key"), "rate"
    )
    df = join_as_struct(
        docs, F.array(F.col(mixture.source).cast("string")), rates_df, source_col
    )

    def sample_copy_count(seed: Column) -> Column:
        rate = F.col(source_col)["rate"]
        uniform = (F.shiftrightunsigned(seed, 12) + 0.5) / 2**52
        return make_struct(
            seed=seed, rate=rate, n_copies=poisson_quantile(rate, uniform)
        )

    sample = F.col(sample_col)
    df = compute_once(
        df,
        sample_col,
        bind_once(
            F.xxhash64(F.lit(mixture.seed), "doc_id", mixture.source, "text"),
            sample_copy_count,
        ),
    )
    df = df.withColumn(
        copy_col,
        F.explode(
            F.when(sample["n_copies"] > 0, F.sequence(F.lit(0), sample["n_copies"] - 1))
        ),
    )
    copy_metadata = make_struct(
        rate=sample["rate"],
        n_copies=sample["n_copies"],
        copy=F.col(copy_col),
        shuffle_key=F.xxhash64(sample["seed"], copy_col),
    )
    return _sort_by_hash(
        df.withColumn(sample_col, copy_metadata).drop(source_col, copy_col),
        sample["shuffle_key"],
    )


def _sort_by_hash(df: DataFrame, key: Column) -> DataFrame:
    """Sort globally by a uniform 64-bit key. The range bounds are known, avoiding the sampling scan of `orderBy`."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = F.shiftright(
        (F.shiftright(key, 32) + 2**31) * n_partitions, 32
    ).cast("int")
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(key)
