"""Text templates and phrases used to detect common licences."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A notice that assigns `label` to matching text blocks. `required` words distinguish it from similar notices."""

    label: str
    text: str
    required: str = ""


# Phrases mapped to licence labels. A phrase matches wherever its words appear consecutively.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Licence names, which match only if all their words are present.
_LICENSE_NAMES = {
    "agpl": ["GNU Affero General Public License"],
    "all-rights-reserved": ["All rights reserved"],
    "apache-2": [
        "Apache License, Version 2",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": ["BSD 2-Clause", "BSD 3-Clause", "under the BSD License"],
    "cc-by": ["CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl": ["GNU General Public License", "SPDX-License-Identifier: GPL"],
    "lgpl": ["GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": ["the MIT License", "SPDX-License-Identifier: MIT"],
    "mpl": ["Mozilla Public License", "SPDX-License-Identifier: MPL"],
}

# Opening sentences of standard notices, which are fuzzy-matched to tolerate minor edits.
_LICENSE_NOTICES = (
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        required="Apache License",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        required="GNU General",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
    ),
)

TEMPLATES = (
    *(
        Template(label, name, required=name)
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *_LICENSE_NOTICES,
)
