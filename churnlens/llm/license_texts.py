"""Wordings by which texts state their licence, with the label each one stands for."""

#: Short phrases that settle a label wherever their words stand together.
PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

#: Standard notices, found also with some words changed or missing.
NOTICES = (
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the Software."""),
    ("apache-2", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("gpl-3", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
    option) any later version."""),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-2", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
    General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
    option) any later version."""),
    ("mpl-2", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
    MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/"""),
    ("unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
    binary, for any purpose, commercial or non-commercial, and by any means."""),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2"),
    ("lgpl-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
    Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or
    (at your option) any later version."""),
    ("lgpl-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("lgpl-3", """This library is free software: you can redistribute it and/or modify it under the terms of the GNU
    Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""),
    ("lgpl-3", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("agpl-3", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""),
    ("agpl-3", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc",
     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nd",
     "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc-sa",
     "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nc-nd",
     "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
)

#: What may follow the name of a Creative Commons licence, so that the name is known to be whole.
AFTER_NAME = ("1", "2", "3", "4", "international", "unported", "license", "licence")


def whole_names(*names: str) -> tuple[str, ...]:
    return tuple(f"attribution {name} {after}" for name in names for after in AFTER_NAME)


#: Words that tell a licence from its siblings. Of each group, one must stand in a notice, with no other words between.
MARKS = {
    "gpl-2": (("gnu general",), ("version 2",)),
    "gpl-3": (("gnu general",), ("version 3",)),
    "lgpl-2.1": (("gnu lesser general",), ("version 2 1",)),
    "lgpl-3": (("gnu lesser general",), ("version 3",)),
    "agpl-3": (("gnu affero general",), ("version 3",)),
    "cc-by": (whole_names(""),),
    "cc-by-sa": (whole_names("sharealike", "share alike"),),
    "cc-by-nc": (whole_names("noncommercial", "non commercial"),),
    "cc-by-nd": (whole_names("noderivatives", "no derivatives", "noderivs", "no derivs"),),
    "cc-by-nc-sa": (whole_names(*(f"{a} {b}" for a in ("noncommercial", "non commercial")
                                  for b in ("sharealike", "share alike"))),),
    "cc-by-nc-nd": (whole_names(*(f"{a} {b}" for a in ("noncommercial", "non commercial")
                                  for b in ("noderivatives", "no derivatives", "noderivs", "no derivs"))),),
}
