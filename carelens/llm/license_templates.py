"""Licence notices to look for, with braces around the words that tell the licence apart.

``NOTICES`` are the texts that licences ask for.  ``NAMES`` are the names that
one-line forms such as "under the ... License" give, with and without a version.
A name without a version stands for the family, for example ``GPL``.
"""

from __future__ import annotations

from itertools import product

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {0}}} as published by the "
        "Free Software Foundation, either {{version {1}}} of the License, or (at your option) any later version.")
_GNU_ONLY = ("This program is free software; you can redistribute it and/or modify it under the terms of the {{GNU {0}}}, {{version {1}}}, "
             "as published by the Free Software Foundation.")
_GNU_ONLY_OF = ("This program is free software; you can redistribute it and/or modify it under the terms of the {{GNU {0}}} as published by the "
                "Free Software Foundation; {{version {1}}} of the License.")
_GNU_LICENSES = [
    ("GPL", "General Public License", ["1", "2", "3"]),
    ("LGPL", "Lesser General Public License", ["2.1", "2", "3"]),
    ("LGPL", "Library General Public License", ["2"]),
    ("AGPL", "Affero General Public License", ["3"]),
]

_BSD = ("{Redistribution and use} in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met")
_BSD_SOURCE = (": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
               "disclaimer.")
_BSD_BINARY = (" 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
               "disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_ADVERTISING = (" 3. All {advertising materials} mentioning features or use of this software must display the following acknowledgement: "
                    "This product includes software developed by the organization.")
_BSD_NAMES = (" Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote} products "
              "derived from this software without specific prior written permission.")
_BSD_AUTHOR = " The name of the author may not be used to {endorse or promote} products derived from this software without specific prior written permission."
_ISC = "{{Permission to use, copy, modify}}, and/or distribute this software for any purpose with or without fee is hereby granted{0}"

NOTICES = [
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD", _BSD),
    ("BSD-1-Clause", _BSD + _BSD_SOURCE.replace("disclaimer.", "{disclaimer. THIS SOFTWARE}")),
    ("BSD-2-Clause", _BSD + _BSD_SOURCE + _BSD_BINARY.replace("distribution.", "{distribution. THIS SOFTWARE}")),
    ("BSD-3-Clause", _BSD + _BSD_SOURCE + _BSD_BINARY + " 3." + _BSD_NAMES),
    ("BSD-3-Clause", _BSD + _BSD_SOURCE + _BSD_BINARY + " 3." + _BSD_AUTHOR),
    ("BSD-4-Clause", _BSD + _BSD_SOURCE + _BSD_BINARY + _BSD_ADVERTISING + " 4." + _BSD_NAMES),
    ("BSL-1.0", "Distributed under the {Boost Software License, Version 1.0}."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
                "documentation {covered by this license} (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software"),
    ("CC0-1.0", "To the extent possible under law, the author has {waived all copyright} and related or neighboring rights to this work."),
    ("CDDL", "The contents of this file are subject to the terms of the {Common Development and Distribution License} (the \"License\"). "
             "You may not use this file except in compliance with the License."),
    ("CDDL-1.0", "The contents of this file are subject to the terms of the {Common Development and Distribution License, Version 1.0} only "
                 "(the \"License\"). You may not use this file except in compliance with the License."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the {Eclipse Public License v1.0} which "
                "accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the {Eclipse Public License 2.0} which is "
                "available at https://www.eclipse.org/legal/epl-2.0"),
    ("ISC", _ISC.format(", {provided that the above copyright notice} and this permission notice appear in all copies.")),
    ("0BSD", _ISC.format(". {THE SOFTWARE IS PROVIDED} \"AS IS\"")),
    ("MIT", "Released under the {MIT License}."),
    ("MIT", "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to {deal in} the Software without restriction"),
    ("MIT-0", "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and associated "
              "documentation files (the \"Software\"), to {deal in} the Software without restriction, including without limitation the rights "
              "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
              "whom the Software is furnished to {do so. THE SOFTWARE IS PROVIDED}"),
    ("MPL-1.1", "The contents of this file are subject to the {Mozilla Public License Version 1.1} (the \"License\"); you may not use this file "
                "except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."),
    ("OFL-1.1", "This Font Software is licensed under the {SIL Open Font License, Version 1.1}."),
    ("Unlicense", "This is free and unencumbered software {released into the public domain}."),
    ("WTFPL", "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it is allowed "
              "as long as the name is changed. {DO WHAT THE FUCK YOU WANT TO}"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
             "damages arising from the use of this software. {Permission is granted to anyone} to use this software for any purpose"),
]
NOTICES += [(f"{short}-{version if '.' in version else version + '.0'}", form.format(name, version))
            for short, name, versions in _GNU_LICENSES for version in versions for form in (_GNU, _GNU_ONLY, _GNU_ONLY_OF)]

# Licence family, its names, and its versions.
_VERSIONED = [
    ("Apache", ["Apache License", "Apache Software License", "Apache"], ["1.0", "1.1", "2.0"]),
    ("Artistic", ["Artistic License"], ["1.0", "2.0"]),
    ("BSL", ["Boost Software License"], ["1.0"]),
    ("CDDL", ["Common Development and Distribution License", "CDDL"], ["1.0", "1.1"]),
    ("EPL", ["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    ("EUPL", ["European Union Public Licence", "European Union Public License", "EUPL"], ["1.1", "1.2"]),
    ("GFDL", ["GNU Free Documentation License", "GFDL"], ["1.1", "1.2", "1.3"]),
    ("MPL", ["Mozilla Public License", "MPL"], ["1.0", "1.1", "2.0"]),
    ("OFL", ["SIL Open Font License", "Open Font License", "OFL"], ["1.0", "1.1"]),
    ("GPL", ["GNU General Public License", "GNU GPL", "GPL"], ["1.0", "2.0", "3.0"]),
    ("LGPL", ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"], ["2.0", "2.1", "3.0"]),
    ("AGPL", ["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["1.0", "3.0"]),
]
_PLAIN = [
    ("BSD", ["BSD License", "BSD Licence"]),
    ("0BSD", ["0BSD", "Zero-Clause BSD"]),
    *((f"BSD-{n}-Clause", [f"BSD {n}-Clause", f"{n}-Clause BSD", f"{word}-Clause BSD", *other])
      for n, word, other in ((2, "Two", ["Simplified BSD", "FreeBSD License"]), (3, "Three", ["New BSD", "Modified BSD", "Revised BSD"]), (4, "Four", ["Original BSD"]))),
    ("CC0-1.0", ["CC0", "Creative Commons Zero"]),
    ("ISC", ["ISC License", "ISC Licence"]),
    ("MIT", ["MIT License", "MIT Licence"]),
    ("MIT-0", ["MIT-0", "MIT No Attribution"]),
    ("PSF-2.0", ["Python Software Foundation License", "PSF License"]),
    ("Unlicense", ["Unlicense"]),
    ("WTFPL", ["WTFPL"]),
    ("Zlib", ["zlib License", "zlib/libpng License"]),
]
_CC_PARTS = {"BY": ["Attribution"], "NC": ["NonCommercial", "Non-Commercial"], "ND": ["NoDerivatives", "NoDerivs", "No-Derivatives"], "SA": ["ShareAlike", "Share-Alike"]}


def _names() -> list[tuple[str, str]]:
    names = [(name, called) for name, all_ in _PLAIN for called in all_]
    for family, all_, versions in _VERSIONED:
        for called in all_:
            if called != "Apache":  # the foundation's name alone is no licence
                names.append((family, called))
            for version in versions:
                whole = [version, version[:-2]] if version.endswith(".0") else [version]
                names += [(f"{family}-{version}", f"{called}{between}{v}") for v in whole for between in (" ", ", version ", " v", " v. ")]
                if " " not in called:
                    names += [(f"{family}-{version}", f"{called}v{v}") for v in whole]
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        spelled = ["Creative Commons " + "-".join(parts) for parts in product(*(_CC_PARTS[p] for p in kind.split("-")))]
        for called in [f"CC {kind}", f"Creative Commons {kind}", *spelled, *(f"{s} License" for s in spelled)]:
            names += [(f"CC-{kind}", called), *((f"CC-{kind}-{v}", f"{called} {v}") for v in ("1.0", "2.0", "2.5", "3.0", "4.0"))]
    return names


NAMES = _names()
TEMPLATES = NOTICES + [
    ("CC-BY-4.0", "This work is licensed under a {Creative Commons Attribution 4.0} International License."),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4.0}."),
    ("GPL-3.0", "This work is licensed under the {GNU General Public License, version 3}."),
]
TEMPLATES += [(name, f"{form} {{{called}}}") for name, called in NAMES for form in ("{under}", "{under} the", "{under} the terms of the")]
TEMPLATES += [(name, f"{{SPDX-License-Identifier: {name}}}") for name in sorted({name for name, _ in TEMPLATES})]
