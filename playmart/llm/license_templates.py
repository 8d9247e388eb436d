"""Text templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A template for one variant of a licence notice.

    Double braces in `text` mark required key phrases. A document must contain all of them, word
    for word and at roughly the same relative positions. Other words only contribute to the score.
    """

    label: str
    text: str


# Short-form references to three common licences.
MENTIONS = (
    LicenseTemplate("mit", "{{under the MIT license}}"),
    LicenseTemplate("apache-2", "{{Apache License, Version 2}}"),
    LicenseTemplate("cc-by-nc", "{{CC BY-NC}}"),
)

_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the {{GNU %s License}} as"
    " published by the Free Software Foundation, either {{version %s of the License}}"
)
# Licence names and excerpts from their standard notices.
NOTICES = (
    LicenseTemplate(
        "mit",
        "{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), {{to deal in the Software"
        " without restriction}}",
    ),
    LicenseTemplate("mit", "{{SPDX-License-Identifier: MIT}}"),
    LicenseTemplate("apache-2", "{{SPDX-License-Identifier: Apache-2.0}}"),
    LicenseTemplate(
        "apache-2", "the License at http://www.{{apache.org/licenses/LICENSE-2.0}}"
    ),
    LicenseTemplate(
        "bsd",
        "{{Redistribution and use in source and binary forms}}, with or without modification,"
        " {{are permitted provided that}} the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "{{Permission to use, copy, modify}}, and/or distribute this software {{for any purpose"
        " with or without fee}} is hereby granted",
    ),
    LicenseTemplate("gpl-2", "under the {{GNU General Public License, version 2}}"),
    LicenseTemplate("gpl-2", _GNU_NOTICE % ("General Public", "2")),
    LicenseTemplate("gpl-2", "{{SPDX-License-Identifier: GPL-2.0}}"),
    LicenseTemplate("gpl-3", "under the {{GNU General Public License, version 3}}"),
    LicenseTemplate("gpl-3", _GNU_NOTICE % ("General Public", "3")),
    LicenseTemplate("gpl-3", "{{SPDX-License-Identifier: GPL-3.0}}"),
    LicenseTemplate(
        "lgpl", "under the terms of the {{GNU Lesser General Public License}}"
    ),
    LicenseTemplate(
        "agpl-3", "under the terms of the {{GNU Affero General Public License}}"
    ),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the {{Mozilla Public License}}, v. {{2.0}}"
    ),
    LicenseTemplate(
        "epl", "available under the terms of the {{Eclipse Public License}}"
    ),
    LicenseTemplate(
        "unlicense",
        "This is {{free and unencumbered software}} released into the {{public domain}}",
    ),
    LicenseTemplate("cc0", "{{CC0 1.0}} Universal"),
    LicenseTemplate("cc-by", "licensed under {{CC BY 4.0}}"),
    LicenseTemplate(
        "cc-by", "{{Creative Commons Attribution 4.0}} International License"
    ),
    LicenseTemplate("cc-by-sa", "licensed under {{CC BY-SA}}"),
    LicenseTemplate(
        "cc-by-sa", "licensed under a {{Creative Commons Attribution-ShareAlike}}"
    ),
    LicenseTemplate("cc-by-nd", "licensed under {{CC BY-ND}}"),
    LicenseTemplate(
        "cc-by-nc", "licensed under a {{Creative Commons Attribution-NonCommercial}}"
    ),
    LicenseTemplate("all-rights-reserved", "{{All rights reserved}}"),
)
TEMPLATES = MENTIONS + NOTICES
