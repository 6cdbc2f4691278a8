"""Templates for common license notices, by SPDX identifier.

Words in braces are required keywords that distinguish a license from similar ones. Matching ignores case and
punctuation. A license may have several templates, and each license has one for its SPDX tag. For a tag that
combines several licenses, only the best match is reported.
"""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    wording: str


_LICENSE_NAMES = {
    "MIT": ["the {MIT License}", "the {MIT Licence}"],
    "MIT-0": ["the {MIT No Attribution} License"],
    "ISC": ["the {ISC License}", "the {ISC Licence}"],
    "Zlib": ["the {zlib License}"],
    "BSL-1.0": ["the {Boost} Software License, Version {1}.0"],
    "Apache-2.0": ["the {Apache} License, Version {2}.0", "the {Apache 2}.0 License"],
    "BSD-2-Clause": ["the {BSD 2-Clause} License"],
    "BSD-3-Clause": ["the {BSD 3-Clause} License"],
    "MPL-2.0": ["the {Mozilla} Public License, version {2}.0"],
    "EPL-2.0": ["the {Eclipse} Public License, version {2}.0"],
    "GPL-2.0": [
        "the GNU {General Public} License, version {2}",
        "the GNU {GPL} version {2}",
    ],
    "GPL-3.0": [
        "the GNU {General Public} License, version {3}",
        "the GNU {GPL} version {3}",
    ],
    "LGPL-2.1": ["the GNU {Lesser General Public} License, version {2.1}"],
    "LGPL-3.0": ["the GNU {Lesser General Public} License, version {3}"],
    "AGPL-3.0": ["the GNU {Affero General Public} License, version {3}"],
    "GFDL-1.3": ["the GNU {Free Documentation} License, version {1.3}"],
    "CC0-1.0": ["{CC0} 1.0"],
    "Unlicense": ["the {Unlicense}"],
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_LICENSE_NAMES |= {
    f"CC-{code}-{version}": [
        f"{{CC {code} {version}}}",
        f"a Creative Commons {{{name} {version}}}",
        f"the Creative Commons {{{name} {version}}}",
    ]
    for code, name in _CREATIVE_COMMONS.items()
    for version in ("3.0", "4.0")
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {%s Public} "
    "License as published by the Free Software Foundation, either version {%s} of the License, or (at your option) "
    "any later version."
)
_BSD_CONDITIONS = (
    "{Redistribution} and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

TEMPLATES = (
    *(
        Template(license, f"{prefix} under {name}")
        for license, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in ("Licensed", "Released", "This work is licensed")
    ),
    *(
        Template(license, f"{{SPDX-License-Identifier: {license}}}")
        for license in _LICENSE_NAMES
    ),
    Template("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
    Template(
        "MIT",
        "Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies "
        "or substantial portions of the Software.",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template("BSD-2-Clause", _BSD_CONDITIONS),
    Template(
        "BSD-3-Clause",
        _BSD_CONDITIONS
        + " 3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to {endorse or promote} products derived from this software without specific prior written permission.",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0.",
    ),
    Template("GPL-2.0", _GNU_HEADER % ("General", "2")),
    Template("GPL-3.0", _GNU_HEADER % ("General", "3")),
    Template("LGPL-2.1", _GNU_HEADER % ("Lesser General", "2.1")),
    Template("LGPL-3.0", _GNU_HEADER % ("Lesser General", "3")),
    Template("AGPL-3.0", _GNU_HEADER % ("Affero General", "3")),
    Template(
        "Unlicense",
        "This is free and {unencumbered} software released into the {public domain}.",
    ),
)
