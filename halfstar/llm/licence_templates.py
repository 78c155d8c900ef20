"""Text templates for detecting licence names and notices."""

import re
from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice or name. Phrases in brackets are mandatory; the rest may vary."""

    label: str
    wording: str


# Generic phrases that identify a licence family.
BASE_TEMPLATES = (
    Template("cc-by", "[CC BY]"),
    Template("gpl", "[General Public License]"),
    Template("reserved", "[All rights reserved]"),
)

# Names, standard notices and opening grant clauses of common public licences.
NOTICE_TEMPLATES = (
    Template("agpl", "GNU [Affero General Public License]"),
    Template("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    Template("apache-2.0", "[Apache License, Version 2.0]"),
    Template("apache-2.0", "[Apache License 2.0]"),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template("bsd-2-clause", "[BSD 2-Clause]"),
    Template("bsd-3-clause", "[BSD 3-Clause]"),
    Template(
        "bsd-3-clause",
        "may be used to [endorse or promote products] derived from this software without specific "
        "[prior written permission]",
    ),
    Template("bsl-1.0", "[Boost Software License], Version 1.0"),
    Template("cc-by", "[Creative Commons Attribution]"),
    Template("cc-by", "[creativecommons.org/licenses/by]"),
    Template("cc-by-nc", "[CC BY-NC]"),
    Template("cc-by-nc", "Creative [Commons Attribution-NonCommercial]"),
    Template("cc-by-nc-nd", "[CC BY-NC-ND]"),
    Template("cc-by-nc-sa", "[CC BY-NC-SA]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-nd", "Creative [Commons Attribution-NoDerivatives]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "Creative [Commons Attribution-ShareAlike]"),
    Template("cc0-1.0", "[CC0 1.0] Universal"),
    Template("epl", "[Eclipse Public License]"),
    Template("gfdl", "GNU [Free Documentation License]"),
    Template("gpl-2.0", "the [GNU General Public License, version 2]"),
    Template(
        "gpl-2.0",
        "the [GNU General Public License] as published by the Free Software Foundation; either "
        "[version 2] of the License",
    ),
    Template("gpl-3.0", "the [GNU General Public License, version 3]"),
    Template(
        "gpl-3.0",
        "the [GNU General Public License] as published by the Free Software Foundation, either "
        "[version 3] of the License",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template("lgpl", "GNU [Lesser General Public License]"),
    Template("mit", "[MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    Template("mpl", "[Mozilla Public License]"),
    Template(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
)

# Prefixes of the SPDX identifiers that no template above matches.
SPDX_LABELS = (
    "agpl apache-2.0 bsl-1.0 epl gfdl gpl-2.0 gpl-3.0 isc lgpl mit mpl unlicense zlib"
).split()
SPDX_TEMPLATES = tuple(
    Template(label, f"SPDX-[License-Identifier: {label}]") for label in SPDX_LABELS
)

# Short licence names commonly used in prose.
SHORT_NAMES = {
    "agpl": ("AGPL", "AGPLv3"),
    "apache-2.0": ("Apache 2.0 License",),
    "bsd": ("BSD License",),
    "cc0-1.0": ("CC0",),
    "gpl": ("GNU GPL",),
    "gpl-2.0": ("GPLv2", "GPL v2"),
    "gpl-3.0": ("GPLv3", "GPL v3"),
    "isc": ("ISC License",),
    "lgpl": ("LGPL", "LGPLv2", "LGPLv3"),
    "mit": ("MIT-licensed",),
}
SHORT_TEMPLATES = tuple(
    Template(label, f"[{name}]")
    for label, names in SHORT_NAMES.items()
    for name in names
)

# British-spelling variants of the templates that contain "License".
BRITISH_TEMPLATES = tuple(
    Template(label, re.sub(r"License\b", "Licence", wording))
    for label, wording in BASE_TEMPLATES + NOTICE_TEMPLATES + SHORT_TEMPLATES
    if re.search(r"License\b", wording)
)

TEMPLATES = (
    BASE_TEMPLATES
    + NOTICE_TEMPLATES
    + SPDX_TEMPLATES
    + SHORT_TEMPLATES
    + BRITISH_TEMPLATES
)
