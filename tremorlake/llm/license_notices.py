"""Training data for the license scanner: notice templates, names, excerpts and negatives."""

UNKNOWN_LICENSE = "unknown"
NO_LICENSE = "none"

# Common license notice templates; each is filled in with every license name below.
NOTICE_TEMPLATES = (
    "Licensed under %s.",
    "Released under %s.",
    "This work is licensed under %s.",
    "This software is distributed under the terms of %s.",
    "Content is available under %s unless otherwise noted.",
    "Use of this source code is governed by %s.",
    "License: %s",
    "SPDX-License-Identifier: %s",
)

# License names by family. Licenses outside these families are examples for the unknown class.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "MIT", "the MIT (Expat) licence"),
    "Apache": (
        "the Apache License, Version 2.0",
        "Apache-2.0",
        "the Apache Software License",
    ),
    "BSD": ("the BSD 3-Clause License", "BSD-2-Clause", "a BSD-style license"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License v2 or later",
        "GPL-3.0-only",
        "the GNU GPL",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License, version 3",
        "LGPL-2.1",
        "the GNU LGPL",
    ),
    "AGPL": (
        "the GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "the GNU AGPL",
    ),
    "MPL": ("the Mozilla Public License, v. 2.0", "MPL-2.0"),
    "CC-BY": (
        "CC BY 4.0",
        "CC-BY-3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": ("CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike License"),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "the Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "the Unlicense",
        "a public domain dedication",
    ),
    UNKNOWN_LICENSE: (
        "the Eclipse Public License 2.0",
        "the European Union Public Licence",
        "the Boost Software License, Version 1.0",
        "the Artistic License",
        "the SIL Open Font License, Version 1.1",
        "the Open Database License",
        "the Open Government Licence v3.0",
        "the Common Development and Distribution License",
        "the LaTeX Project Public License",
        "the Business Source License 1.1",
        "the zlib license",
        "the ISC License",
        "a separate commercial agreement",
        "a custom licence",
        "EUPL-1.2",
        "EPL-2.0",
        "OFL-1.1",
        "ODbL",
    ),
}

# Standard excerpts from the published license texts and their recommended headers.
LICENSE_PASSAGES = (
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    (
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    (
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms"
        " of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    (
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("public-domain", "This work is dedicated to the public domain."),
    ("proprietary", "All rights reserved."),
    ("proprietary", "Copyright 2020. All rights reserved."),
    (
        "proprietary",
        "No part of this publication may be reproduced without the prior written permission of the"
        " publisher.",
    ),
)

# Hard negatives: sentences that share vocabulary with license notices but are not notices.
NEGATIVE_EXAMPLES = (
    "She studied at MIT and now works in public relations.",
    "He lost his driving license last year and has to take the bus to work.",
    "The Apache helicopter flew under the bridge.",
    "The Apache web server listens on port 80 unless otherwise configured.",
    "Version 2.0 of the software was released under great pressure.",
    "Version 3 is available to the general public free of charge.",
    "All seats are reserved for members, who know their rights.",
    "The terms of the treaty were distributed to all delegates.",
    "This work is part of an international project on creative writing.",
    "The source of the river is governed by a separate authority.",
    "The bar is licensed to sell wine, and you may not use the garden without permission.",
    "Send the file by mail, with a copy in cc to the House of Commons.",
    "The GNU compiler turns source code into binary form on BSD and Linux.",
    "The suspects were released under strict conditions.",
    "The album was released under another name.",
    "Heat is released under these circumstances.",
    "Food and blankets were distributed under military escort.",
    "Help is available under the second menu.",
    "A pilot needs a license to fly, and a hunter has to buy one.",
    "They applied for a marriage license in May.",
    "Do you have a licence for that dog?",
    "His license plate was covered in mud.",
    "It is a fact that this was as good as it can be, and that they are with us for now.",
)
