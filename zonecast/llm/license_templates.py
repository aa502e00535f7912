"""Text templates for common public licenses and their notices, keyed by SPDX identifier.

Square brackets mark required words. A match must align all of them, since licenses and their versions can differ
by only a few words.
"""

from __future__ import annotations

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
# License names as they appear after "licensed under".
_LICENSE_NAMES = {
    "AGPL-3.0": [
        "the [GNU] [Affero] General Public License, version [3]",
        "the [AGPL] [3]",
        "the [AGPLv3]",
    ],
    "Apache-2.0": ["the [Apache] License, Version [2.0]", "the [Apache] [2.0]"],
    "BSD-2-Clause": ["the [BSD] [2]-Clause License"],
    "BSD-3-Clause": ["the [BSD] [3]-Clause License"],
    "BSL-1.0": ["the [Boost] Software License, Version [1.0]"],
    **{
        f"CC-{code}-4.0": [
            f"[CC {code} 4.0]",
            f"a Creative [Commons {full_name} 4.0] International License",
        ]
        for code, full_name in _CREATIVE_COMMONS.items()
    },
    "CC0-1.0": ["[CC0] 1.0"],
    "EPL-2.0": ["the [Eclipse] Public License [2.0]"],
    "GPL-2.0": [
        "the [GNU] [General] Public License, version [2]",
        "the [GPL] [2]",
        "the [GPLv2]",
    ],
    "GPL-3.0": [
        "the [GNU] [General] Public License, version [3]",
        "the [GPL] [3]",
        "the [GPLv3]",
    ],
    "ISC": ["the [ISC] License"],
    "LGPL-2.1": [
        "the [GNU] [Lesser] General Public License, version [2.1]",
        "the [LGPL] [2.1]",
    ],
    "LGPL-3.0": [
        "the [GNU] [Lesser] General Public License, version [3]",
        "the [LGPL] [3]",
        "the [LGPLv3]",
    ],
    "MIT": ["the [MIT] License", "[MIT]"],
    "MPL-2.0": ["the [Mozilla] Public License, version [2.0]", "the [MPL] [2.0]"],
    "Unlicense": ["the [Unlicense]"],
}

_GNU_NOTICE = """
    This program is free software: you can [redistribute] it and/or modify it under the terms of the GNU {variant}
    General Public License as published by the Free Software Foundation, either version [{version}] of the License, or
    (at your option) any later version.
"""
_BSD_TERMS = """
    [Redistribution] and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.
"""
# Each license's grant clause or standard header. Warranty disclaimers are too similar to distinguish licenses.
_LICENSE_TEXTS = {
    "AGPL-3.0": _GNU_NOTICE.format(variant="[Affero]", version="3"),
    "Apache-2.0": """
        Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    """,
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": f"""{_BSD_TERMS}
        Neither the name of the copyright holder nor the names of its contributors may be used to [endorse] or promote
        products derived from this software without specific prior written permission.
    """,
    "GPL-2.0": _GNU_NOTICE.format(variant="", version="2"),
    "GPL-3.0": _GNU_NOTICE.format(variant="", version="3"),
    "ISC": """
        [Permission] to use, copy, modify, and/or distribute this software for any purpose with or without [fee] is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
    """,
    "LGPL-2.1": _GNU_NOTICE.format(variant="[Lesser]", version="2.1"),
    "LGPL-3.0": _GNU_NOTICE.format(variant="[Lesser]", version="3"),
    "LicenseRef-All-Rights-Reserved": "All [rights] [reserved]",
    "MIT": """
        Permission is [hereby] granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, [sublicense], and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
    """,
    "Unlicense": """
        This is free and [unencumbered] software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.
    """,
}

# (SPDX identifier, template) pairs. A license can have several templates.
TEMPLATES = (
    *_LICENSE_TEXTS.items(),
    *(
        (spdx_id, f"licensed [under] {name}")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        (spdx_id, f"[SPDX]-License-Identifier: [{spdx_id}]")
        for spdx_id in _LICENSE_NAMES
    ),
)

# Maps synonyms and spelling variants to their canonical form.
EQUIVALENT_WORDS = {
    "available": "licensed",
    "distributed": "licensed",
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "published": "licensed",
    "released": "licensed",
    "sublicence": "sublicense",
    "v": "version",
}
