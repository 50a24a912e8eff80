"""The usual notices of common licences and the texts of the licences.

Names are SPDX names; a suffix tells the notices of one licence apart. Words
in brackets tell a licence from its neighbours: each bracket must stand in a
text word for word.
"""

from __future__ import annotations

import re
from pathlib import Path

_WARRANTY = ('The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the '
             "warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or "
             "copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or "
             "otherwise, arising from, out of or in connection with the software or the use or other dealings in the software.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution. {} This software is "
        'provided by the copyright holders and contributors "as is" and any express or implied warranties, including, but not limited '
        "to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall the "
        "copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages "
        "(including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business "
        "interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including "
        "negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage.")
_ISC = ('The software is provided "as is" and the author disclaims all warranties with regard to this software including all implied '
        "warranties of merchantability and fitness. In no event shall the author be liable for any special, direct, indirect, or "
        "consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract, "
        "negligence or other tortious action, arising out of or in connection with the use or performance of this software.")
_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

NOTICES = {
    "Apache-2.0": "Licensed under the [Apache License, Version 2.0].",
    "Apache-2.0-notice": "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file except in compliance "
                         "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "MIT": "Released under the [MIT License].",
    "MIT-licensed": "Licensed under the [MIT License].",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files, to deal in the Software without restriction",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
                'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
                "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
                "is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be "
                f"included in all copies or substantial portions of the Software. {_WARRANTY}",
    "BSD-2-Clause": "Licensed under the [BSD 2-Clause] License.",
    "BSD-3-Clause": "Licensed under the [BSD 3-Clause] License.",
    "BSD": "Licensed under the [BSD License].",
    "BSD-style": "Use of this source code is governed by a [BSD-style license] that can be found in the LICENSE file.",
    "BSD-2-Clause-text": _BSD.format(""),
    "BSD-3-Clause-text": _BSD.format("[Neither the name] of the copyright holder nor the names of its contributors may be used to endorse or promote "
                                     "products derived from this software without specific prior written permission."),
    "ISC": "Licensed under the [ISC License].",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                f"[provided that the above copyright notice] and this permission notice appear in all copies. {_ISC}",
    "0BSD-text": f"Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is [hereby granted. The software] {_ISC[13:]}",
    "MPL-2.0": "Licensed under the [Mozilla Public License, version 2.0].",
    "MPL-2.0-notice": "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was not "
                      "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "CC0-1.0": "Released under [CC0 1.0].",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
                 "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
                 "non-commercial, and by any means.",
    "AGPL-3.0-network-use": "[Remote Network Interaction]; Use with the GNU General Public License. Notwithstanding any other provision of this License, if "
                            "you modify the Program, your modified version must prominently offer all users interacting with it remotely through "
                            "a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of "
                            "your version",
    "all-rights-reserved": "[All rights reserved].",
}
for _kind, _version in (("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3")):
    _name = f"{_kind}-{_version}" if "." in _version else f"{_kind}-{_version}.0"
    NOTICES |= {
        _name: f"This work is licensed under the [{_GNU[_kind]}, version {_version}].",
        f"{_name}-short": f"Licensed under the [{_kind}v{_version}].",
        f"{_name}-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the "
                             f"[{_GNU[_kind]} as published] by the Free Software Foundation; either [version {_version} of the License], or "
                             "(at your option) any later version.",
        f"{_name}-only": "This program is free software; you can redistribute it and/or modify it under the terms of the "
                         f"[{_GNU[_kind]} version {_version} as published] by the Free Software Foundation.",
    }
for _terms, _title in _CC.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NOTICES |= {
            f"CC-{_terms}-{_version}": f"Licensed under [CC {_terms} {_version}].",
            f"CC-{_terms}-{_version}-notice": f"This work is licensed under a [Creative Commons {_title} {_version}] International License.",
        }
# Whole texts of the longer licences. The title tells the GPL from the AGPL, which shares most of its text.
NOTICES |= {f"{path.stem}-text": re.sub(r"GNU GENERAL PUBLIC LICENSE\s+Version \d", r"[\g<0>]", re.sub(r"[\[\]]", " ", path.read_text()), count=1)
            for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
