"""Default phrases and templates for the license scan."""

# Maps each phrase to its label. A phrase matches wherever its words appear consecutively.
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices of common licenses, and the short forms used to cite them on web pages.
LICENSE_TEMPLATES = {
    "agpl": ["GNU Affero General Public License"],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of"
        " the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "governed by a BSD-style license",
    ],
    "cc-by": ["licensed under a Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": [
        "CC BY-ND",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-sa": ["CC BY-SA", "CC BY-NC-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": [
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to this work",
    ],
    "epl": ["made available under the terms of the Eclipse Public License"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl": [
        "under the terms of the GNU General Public License",
        "licensed under the GNU General Public License",
        "under the GNU GPL",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License"],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "reserved": [
        "All rights reserved",
        "No part of this publication may be reproduced, stored in a retrieval system, or"
        " transmitted in any form or by any means",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "zlib": [
        "Permission is granted to anyone to use this software for any purpose, including"
        " commercial applications, and to alter it and redistribute it freely",
    ],
}
