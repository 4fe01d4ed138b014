"""Default license notice templates. Brackets mark the key phrases required for a match."""

# Standalone phrases that identify a license family regardless of context.
BASE_TEMPLATES = (
    ("cc-by", "[cc by]"),
    ("gpl", "[general public license]"),
    ("reserved", "[all rights reserved]"),
)

# Standard notices and opening sentences of common public licenses, with labels based on their SPDX identifiers.
NOTICE_TEMPLATES = (
    ("agpl", "under the terms of the GNU [Affero General Public License]"),
    ("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    ("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided "
        "that the following conditions are met",
    ),
    ("bsd-2-clause", "Licensed under the [BSD 2-Clause] License"),
    ("bsd-3-clause", "Licensed under the [BSD 3-Clause] License"),
    ("cc-by", "This work is licensed under a [Creative Commons Attribution] License"),
    ("cc-by-nc", "Licensed under [CC BY-NC]"),
    (
        "cc-by-nc",
        "This work is licensed under a [Creative Commons Attribution-NonCommercial] License",
    ),
    ("cc-by-nc-nd", "Licensed under [CC BY-NC-ND]"),
    ("cc-by-nc-sa", "Licensed under [CC BY-NC-SA]"),
    ("cc-by-nd", "Licensed under [CC BY-ND]"),
    ("cc-by-sa", "Licensed under [CC BY-SA]"),
    (
        "cc-by-sa",
        "This work is licensed under a [Creative Commons Attribution-ShareAlike] License",
    ),
    ("cc0-1.0", "[CC0 1.0] Universal Public Domain Dedication"),
    ("epl", "made available under the terms of the [Eclipse Public License]"),
    ("gpl-2.0", "licensed under the [GNU General Public License], [version 2]"),
    (
        "gpl-2.0",
        "the [GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    ("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    ("gpl-3.0", "licensed under the [GNU General Public License], [version 3]"),
    (
        "gpl-3.0",
        "the [GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    ("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    (
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is "
        "hereby granted",
    ),
    ("lgpl", "under the terms of the GNU [Lesser General Public License]"),
    ("mit", "Released under the [MIT License]"),
    ("mit", "[SPDX-License-Identifier: MIT]"),
    (
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "[associated documentation files]",
    ),
    ("mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    (
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

DEFAULT_TEMPLATES = BASE_TEMPLATES + NOTICE_TEMPLATES
