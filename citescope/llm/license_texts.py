"""Training data for the licence classifier: licence names, boilerplate phrases and hard negative examples."""

from collections.abc import Iterator

NONE, UNKNOWN = "none", "unknown"

# Common names and SPDX identifiers for each licence family.
FAMILY_NAMES = {
    "MIT": ["the MIT License", "the MIT licence", "the Expat License", "MIT-0"],
    "Apache": [
        "the Apache License, Version 2.0",
        "the Apache License",
        "the Apache 2.0 license",
        "Apache-2.0",
    ],
    "BSD": [
        "the BSD License",
        "the BSD 3-Clause License",
        "a BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ],
    "ISC": ["the ISC License", "the ISC licence"],
    "GPL": [
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPLv2",
        "GPLv3",
        "GPL-2.0-only",
        "GPL-3.0-or-later",
    ],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU Lesser General Public License, version 3",
        "the GNU Library General Public License",
        "the GNU LGPL",
        "LGPL-2.1-or-later",
    ],
    "AGPL": [
        "the GNU Affero General Public License",
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
        "AGPL-3.0-only",
    ],
    "MPL": [
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
        "MPL-2.0",
    ],
    "EPL": ["the Eclipse Public License", "the Eclipse Public License 2.0", "EPL-1.0"],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "public-domain": [
        "CC0 1.0 Universal",
        "CC0",
        "the Unlicense",
        "the Public Domain Dedication",
    ],
    "proprietary": ["a proprietary license", "a commercial end user license agreement"],
}

# Templates for notices that grant a licence by name.
NOTICE_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This software is distributed under the terms of {}.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "Copyright the authors, published under {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

# Sentences from the licences' own texts and standard headers.
FAMILY_PHRASES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        "SPDX-License-Identifier: MIT",
        "License: MIT",
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation"
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation"
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights",
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright the publisher. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ],
}

# Generic names for licences of no known family. The distinctive part would be out of vocabulary, so it is omitted.
UNNAMED_LICENSES = [
    "the License",
    "the licence",
    "the License, Version 1.1",
    "the License 2.0",
    "the Public License",
    "the Public License, version 3",
    "the Software License 1.0",
    "the Open License",
    "the Free Documentation License",
    "the Community License Agreement",
]

# Hard negatives: ordinary sentences that share words with licence notices.
NEGATIVE_EXAMPLES = [
    "She studied physics at MIT and works there still.",
    "Er kam mit dem Zug, und alle fuhren mit.",
    "The Apache web server answers most of these requests.",
    "Apache Spark 2.0 was released in the summer.",
    "His driving license expired last year.",
    "The bar lost its licence to sell wine.",
    "A licensed electrician must check the work.",
    "The gnu is a large antelope.",
    "The general public can use the library free of charge.",
    "All tables are reserved for tonight.",
    "They marched for civil rights and human rights.",
    "The prisoner was released under strict conditions.",
    "Version 3 of the software is available as source code.",
    "The engine has 250 cc and weighs 4.0 kg.",
    "The House of Commons met under its new speaker.",
    "An eclipse of the sun was seen by the public.",
    "Mozilla published a new version of its browser.",
    "The server runs BSD and stores each file twice.",
    "You may not enter without permission.",
    "Copyright law is taught in the second of three terms.",
    "This work is a creative and international effort by many authors.",
    "Tous les enfants ont des droits.",
    "Todos los asientos están reservados.",
]


def generate_labelled_sentences() -> Iterator[tuple[str, str, bool]]:
    """Yield tuples of class label, sentence, and whether the sentence was generated from a template."""
    for family, names in [*FAMILY_NAMES.items(), (UNKNOWN, UNNAMED_LICENSES)]:
        yield from (
            (family, template.format(name), True)
            for name in names
            for template in NOTICE_TEMPLATES
        )
    for family, phrases in [*FAMILY_PHRASES.items(), (NONE, NEGATIVE_EXAMPLES)]:
        yield from ((family, phrase, False) for phrase in phrases)
