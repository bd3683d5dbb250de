"""Sentences of public licences and notices, and the rules that name a licence."""

# Identifiers of sentences, and the sentences as licences have them.
SENTENCES = {
    "mit.grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit.notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit.short": "Released under the MIT License.",
    "mit.licensed": "Licensed under the MIT License.",
    "isc.grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc.and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd.grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd.source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd.binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd.endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache.short": "Licensed under the Apache License, Version 2.0.",
    "apache.header": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache.comply": "you may not use this file except in compliance with the License.",
    "gpl3.short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl.grant3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl.grant2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl.warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "lgpl.grant21": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl.grant3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl.grant3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl2.subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "epl2.terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "bsl1.short": "Distributed under the Boost Software License, Version 1.0.",
    "zlib.as-is": "This software is provided 'as-is', without any express or implied warranty.",
    "zlib.grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "ccby4.short": "Licensed under CC BY 4.0.",
    "ccbysa4.short": "Licensed under CC BY-SA 4.0.",
    "ccbync4.short": "Licensed under CC BY-NC 4.0.",
    "ccby4.work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc0.short": "Released under CC0 1.0.",
    "unlicense.domain": "This is free and unencumbered software released into the public domain.",
    "reserved": "All rights reserved.",
}

# Licences by the sentences that show them, in this order; the first rule wins
# where a later one's sentences are part of it.
RULES = [
    ("BSD-3-Clause", ["bsd.grant", "bsd.source", "bsd.binary", "bsd.endorse"]),
    ("BSD-2-Clause", ["bsd.grant", "bsd.source", "bsd.binary"]),
    ("MIT", ["mit.grant", "mit.notice"]),
    ("MIT", ["mit.short"]),
    ("MIT", ["mit.licensed"]),
    ("ISC", ["isc.grant"]),
    ("ISC", ["isc.and"]),
    ("Zlib", ["zlib.grant"]),
    ("BSL-1.0", ["bsl1.short"]),
    ("MPL-2.0", ["mpl2.subject"]),
    ("EPL-2.0", ["epl2.terms"]),
    ("LGPL-2.1-or-later", ["lgpl.grant21"]),
    ("LGPL-3.0-or-later", ["lgpl.grant3"]),
    ("AGPL-3.0-or-later", ["agpl.grant3"]),
    ("Apache-2.0", ["apache.header", "apache.comply"]),
    ("Apache-2.0", ["apache.short"]),
    ("GPL-3.0-or-later", ["gpl.grant3"]),
    ("GPL-2.0-or-later", ["gpl.grant2"]),
    ("GPL-3.0-only", ["gpl3.short"]),
    ("CC-BY-4.0", ["ccby4.short"]),
    ("CC-BY-4.0", ["ccby4.work"]),
    ("CC-BY-SA-4.0", ["ccbysa4.short"]),
    ("CC-BY-NC-4.0", ["ccbync4.short"]),
    ("CC0-1.0", ["cc0.short"]),
    ("Unlicense", ["unlicense.domain"]),
    ("LicenseRef-all-rights-reserved", ["reserved"]),
]

# Lines that name a licence by its identifier, for every licence above and some more.
TAGGED = sorted({name for name, _ in RULES if not name.startswith("LicenseRef")}
                | {"GPL-2.0-only", "GPL-2.0", "GPL-3.0", "LGPL-2.1-only", "LGPL-2.1", "LGPL-3.0-only", "LGPL-3.0", "AGPL-3.0-only", "AGPL-3.0"})
SENTENCES |= {f"spdx.{name}": f"SPDX-License-Identifier: {name}" for name in TAGGED}
RULES += [(name, [f"spdx.{name}"]) for name in TAGGED]
