"""Phrases and templates used for licence detection."""

# Maps each phrase to its licence label. Matching the words consecutively is enough to assign it.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Maps each label to the licence's full name, SPDX tag and standard notice text. At the default
# threshold, a template of ten words or fewer must match in full.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License", "SPDX-License-Identifier: AGPL"],
    "apache": [
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License",
    ],
    "bsd": [
        "under the BSD License",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ],
    "cc-by": [
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0",
    ],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0 Universal", "CC0 Public Domain Dedication"],
    "gpl": [
        "GNU General Public License",
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ],
    "isc": [
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ],
    "lgpl": ["GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": [
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ],
    "mpl": [
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL",
        "If a copy of the MPL was not distributed with this file, You can obtain one",
    ],
    "reserved": ["All rights reserved"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
