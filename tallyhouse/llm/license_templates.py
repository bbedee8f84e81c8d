"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license template in which each [bracketed] part of `wording` is a required key phrase.

    Matching ignores case and punctuation. `base` marks the phrases that reports count separately.
    """

    label: str
    wording: str
    base: bool = False


_GNU_GRANT = (
    "under the terms of the [GNU {} Public License as published by] the Free Software"
)

# Short notices, SPDX tags and the opening grant clauses of common public licenses.
TEMPLATES = (
    LicenseTemplate("mit", "[under the MIT license]", base=True),
    LicenseTemplate("apache-2", "[Apache License, Version 2]", base=True),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]", base=True),
    LicenseTemplate("agpl-3", "[GNU Affero General Public License]"),
    LicenseTemplate("agpl-3", "[SPDX-License-Identifier: AGPL-3]"),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
    LicenseTemplate("apache-2", "[SPDX-License-Identifier: Apache-2]"),
    LicenseTemplate(
        "apache-2", "a copy of the License at www.[apache.org/licenses/LICENSE-2.0]"
    ),
    LicenseTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification,"
        " [are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "[CC BY 4.0]"),
    LicenseTemplate("cc-by", "[Creative Commons Attribution 4.0] International"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("gpl-2", "[GNU General Public License, version 2]"),
    LicenseTemplate("gpl-2", "[SPDX-License-Identifier: GPL-2]"),
    LicenseTemplate(
        "gpl-2", _GNU_GRANT.format("General") + " Foundation; either [version 2]"
    ),
    LicenseTemplate("gpl-3", "[GNU General Public License, version 3]"),
    LicenseTemplate("gpl-3", "[SPDX-License-Identifier: GPL-3]"),
    LicenseTemplate(
        "gpl-3", _GNU_GRANT.format("General") + " Foundation, either [version 3]"
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose"
        " [with or without fee is hereby granted]",
    ),
    LicenseTemplate("lgpl", "[GNU Lesser General Public License]"),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this"
        " software and [associated documentation] files, to deal in the Software without"
        " restriction",
    ),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate("mpl-2", "[Mozilla Public License Version 2]"),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
