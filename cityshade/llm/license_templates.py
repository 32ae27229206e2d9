"""License templates for the license scanner, keyed by SPDX identifier. Matching ignores case and punctuation."""

# License names as they appear in one-line notices.
LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the GNU AGPLv3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0",),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
}

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Grant clauses from the license texts and their standard headers.
GRANTS = {
    "AGPL-3.0-or-later": _GNU_GRANT.format("Affero General Public", 3),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission."
    ),
    "GPL-2.0-or-later": _GNU_GRANT.format("General Public", 2),
    "GPL-3.0-or-later": _GNU_GRANT.format("General Public", 3),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LGPL-3.0-or-later": _GNU_GRANT.format("Lesser General Public", 3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    *(
        (spdx_id, f"under {name}")
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
    ),
    *GRANTS.items(),
)

# Keywords that mark the surrounding text as a candidate notice. Every template must contain at least one.
CUE_WORDS = (
    "agplv3 cc cc0 conditions copyright gplv2 gplv3 license permission redistribute redistribution redistributions "
    "rights software"
).split()

# Words that distinguish between licenses or negate one. A notice must not differ from its template in any of them.
DISTINGUISHING_WORDS = (
    "affero apache bsd cc gnu isc lesser library mit mozilla nc nd neither never no noderivatives non noncommercial "
    "not sa sharealike"
).split()
