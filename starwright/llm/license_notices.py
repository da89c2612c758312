"""Usual notices of common licenses, by SPDX identifier.

An entry holds one or more wordings with ``|`` between them. Words in square brackets tell a
license from its relatives, so they must stand in a text side by side; of the rest, some may differ.
"""

from __future__ import annotations


def _under(*names: str) -> list[str]:
    """Wordings that put a work under a license of these names."""
    out = []
    for name in names:
        if "[" in name or len(name.replace("-", " ").replace(".", " ").split()) > 2:
            out.append(f"Licensed under {name if '[' in name else f'[{name}]'}")
        else:  # too short to let any word differ
            out += [f"[under {name}]", f"[under the {name}]"]
    return out


def _creative_commons() -> dict[str, list[str]]:
    found = {}
    for code, *names in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike", "Attribution-Share Alike"),
            ("BY-NC", "Attribution-NonCommercial", "Attribution-Non-Commercial"),
            ("BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs",
             "Attribution-Non-Commercial-No Derivative Works")):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{code}-{version}"] = _under(
                f"CC {code} {version}", *(f"Creative Commons {name} {version}" for name in names),
                *(f"[Creative Commons {name} License] [{version}]" for name in names))
    return found


def _gnu() -> dict[str, list[str]]:
    found = {}
    for code, name, versions in (("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
                                 ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
                                 ("LGPL", "GNU Library General Public License", ("2.0",)),
                                 ("AGPL", "GNU Affero General Public License", ("3.0",))):
        for version in versions:
            v = version.removesuffix(".0")
            only = [f"This work is licensed under the [{name}], [version {v}]",
                    f"Licensed under the [{name}], [version {v}]", f"Licensed under the [{name}] [v{v}]",
                    *_under(f"{code}v{v}", f"{code} v{v}", f"{code}-{version}", f"{code} {v}", f"GNU {code}v{v}",
                            f"GNU {code} v{v}", f"GNU {code} version {v}", f"{code} version {v}")]
            later = [f"{wording.removesuffix(']')} {more}]" for wording in only
                     for more in ("or later", "or newer", "or any later version", "or (at your option) any later version")]
            only.append(f"[SPDX-License-Identifier: {code}-{version}]")
            for thing in ("program", "library"):
                start = f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the [{name}]"
                only += [f"{start} as published by the Free Software Foundation, [version {v}] of the License",
                         f"{start} [version {v}] as published by the Free Software Foundation"]
                later.append(f"{start} as published by the Free Software Foundation, either [version {v}] of the License, "
                             "or (at your option) [any later version]")
            found[f"{code}-{version}-only"], found[f"{code}-{version}-or-later"] = only, later
    return found


_NAMED = {
    "0BSD": _under("BSD Zero Clause License", "Zero-Clause BSD", "0BSD"),
    "AFL-3.0": _under("[Academic Free License] [3.0]"),
    "Apache-1.1": _under("[Apache] [License, Version 1.1]", "[Apache Software License] [1.1]"),
    "Apache-2.0": _under("Apache License 2.0", "Apache 2.0", "Apache-2.0 License", "Apache License v2", "Apache License, Version 2"),
    "Artistic-1.0": _under("Artistic License 1.0"),
    "Artistic-2.0": _under("Artistic License 2.0", "Artistic License, Version 2.0"),
    "BSD-2-Clause": _under("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": _under("3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"),
    "BSD-4-Clause": _under("BSD 4-Clause", "4-Clause BSD", "Original BSD License"),
    "BSL-1.0": [*_under("Boost Software License"), """Permission is hereby granted, free of charge, to any person or organization
        obtaining a copy of the software and accompanying documentation [covered by this license]"""],
    "CC0-1.0": _under("CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0", "CC0 1.0 Universal"),
    "CDDL-1.0": _under("[Common Development and Distribution License] [1.0]", "CDDL 1.0"),
    "CDDL-1.1": _under("[Common Development and Distribution License] [1.1]", "CDDL 1.1"),
    "EPL-1.0": _under("[Eclipse Public License] [1.0]", "EPL 1.0"),
    "EPL-2.0": _under("[Eclipse Public License] [2.0]", "EPL 2.0"),
    "EUPL-1.1": _under("[European Union Public Licence] [1.1]", "EUPL 1.1"),
    "EUPL-1.2": _under("[European Union Public Licence] [1.2]", "EUPL 1.2"),
    "GFDL-1.2": _under("[GNU Free Documentation License] [Version 1.2]"),
    "GFDL-1.3": _under("[GNU Free Documentation License] [Version 1.3]"),
    "ISC": [*_under("ISC License", "ISC"), """Permission to use, copy, modify, and/or distribute this software for any purpose
        with or without fee is hereby granted, [provided that the above copyright notice] and this permission notice appear in all copies"""],
    "MIT": _under("MIT License", "Expat License"),
    "MIT-0": _under("MIT No Attribution", "MIT-0 License"),
    "MPL-1.1": [*_under("[Mozilla Public License] [1.1]", "MPL 1.1"),
                "The contents of this file are subject to the [Mozilla Public License Version 1.1]"],
    "MPL-2.0": _under("[Mozilla Public License] [2.0]", "MPL 2.0"),
    "MS-PL": _under("Microsoft Public License", "Ms-PL"),
    "ODbL-1.0": _under("Open Database License", "ODbL"),
    "OFL-1.1": _under("SIL Open Font License"),
    "PostgreSQL": _under("PostgreSQL License"),
    "Python-2.0": _under("Python Software Foundation License", "PSF License"),
    "Unlicense": [*_under("Unlicense"), "This is free and unencumbered software released into the [public domain]"],
    "WTFPL": _under("Do What The Fuck You Want To Public License", "WTFPL"),
    "Zlib": [*_under("zlib License", "zlib/libpng License"), """This software is provided 'as-is', without any express or implied
        warranty. [In no event will the authors be held liable] for any damages arising from the use of this software"""],
} | _creative_commons() | _gnu()

# Notices with a text of their own. Where a text names no version, neither does its entry.
NOTICES = {
    "Apache-2.0": "Licensed under the [Apache] License, Version [2.0].",
    "Apache-2.0 header": """Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD-3-Clause": "Licensed under the [BSD 3-Clause] License.",
    "CC-BY-4.0": "Licensed under [CC BY 4.0].",
    "CC-BY-NC-4.0": "Licensed under [CC BY-NC 4.0].",
    "CC-BY-SA-4.0": "Licensed under [CC BY-SA 4.0].",
    "GPL-3.0-only": "This work is licensed under the [GNU General Public License], [version 3].",
    "MIT": "Released under the [MIT] License.",
    "MIT grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "BSD": "Redistribution and use in source and binary forms",
    "BSD-2-Clause text": """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided [with the distribution. THIS SOFTWARE IS PROVIDED]""",
    "BSD-3-Clause text": """with the distribution. 3. [Neither the name of] the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission""",
    "BSD-4-Clause text": """[All advertising materials mentioning features or use of this software] must display the following
        acknowledgement: This product includes software developed by""",
    "GPL, LGPL or AGPL": "This program is free software: you can redistribute it | This library is free software: you can redistribute it",
    "Apache-2.0 text": "[Apache License Version 2.0, January 2004]",
    "GPL-2.0 text": "[GNU GENERAL PUBLIC LICENSE Version 2, June 1991]",
    "GPL-3.0 text": "[GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007]",
    "LGPL-2.1 text": "[GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999]",
    "LGPL-3.0 text": "[GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007]",
    "AGPL-3.0 text": "[GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007]",
}

# All of these, and what puts a work under a license by its name or identifier.
TEMPLATES = NOTICES | {
    name: " | ".join([*([NOTICES[name]] if name in NOTICES else []), *wordings, f"[SPDX-License-Identifier: {name}]"])
    for name, wordings in _NAMED.items()}
