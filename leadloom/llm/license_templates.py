"""Default templates for license scanning: one-line statements and the standard notices of public licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The reference text of a license notice. `license` is the SPDX identifier where one exists."""

    license: str
    text: str


# Common verbs and license names, combined to generate the one-line templates.
VERBS = ["Licensed", "Released", "Distributed"]
LICENSE_NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    **{
        f"CC-{terms}-{version}": f"CC {terms} {version}"
        for terms in ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
        for version in ["3.0", "4.0"]
    },
}

GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
    "License as published by the Free Software Foundation, either version {version} of the License, or (at your "
    "option) any later version."
)
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

# Standard notices as published by the license stewards.
NOTICES = [
    Template("All-Rights-Reserved", "All rights reserved."),
    Template("AGPL-3.0-or-later", GNU_NOTICE.format(kind="Affero General", version=3)),
    Template(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    Template("BSD-2-Clause", BSD_CONDITIONS),
    Template("BSD-3-Clause", f"{BSD_CONDITIONS} {BSD_ENDORSEMENT}"),
    Template("GPL-2.0-or-later", GNU_NOTICE.format(kind="General", version=2)),
    Template("GPL-3.0-or-later", GNU_NOTICE.format(kind="General", version=3)),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template("LGPL-3.0-or-later", GNU_NOTICE.format(kind="Lesser General", version=3)),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

TEMPLATES = [
    *NOTICES,
    *(
        Template(key, f"{verb} under {name}.")
        for key, name in LICENSE_NAMES.items()
        for verb in VERBS
    ),
]

# Every template contains at least one of these words, so texts with none of them are skipped.
TRIGGER_WORDS = [
    "distributed",
    "license",
    "licensed",
    "permission",
    "redistribution",
    "released",
    "reserved",
]

NEGATIONS = frozenset(["neither", "never", "no", "nor", "not"])
# Like numbers, these words change what a notice grants or which license it refers to.
DECISIVE_WORDS = NEGATIONS | frozenset(
    "affero apache bsd cc commercial except general gnu isc later lesser mit mozilla nc nd noncommercial only sa "
    "without".split()
)
