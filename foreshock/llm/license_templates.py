"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A span matches if its word-level similarity to ``text`` is at least ``min_score`` and it contains the ``decisive``
    phrases verbatim. These distinguish nearly identical notices, such as different versions of a license.
    """

    label: str
    text: str
    min_score: float = 1.0
    decisive: tuple[str, ...] = ()


# Phrases for which every occurrence is counted.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Other license names and short statements, which require an exact match.
STATEMENTS = (
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("mpl-2", "Mozilla Public License, version 2"),
    LicenseTemplate("bsd-2", "BSD 2-Clause License"),
    LicenseTemplate("bsd-3", "BSD 3-Clause License"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# Opening sentences of the standard notices, fuzzy-matched because they are often reflowed or slightly edited.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        0.8,
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        0.8,
        ("Apache", "2.0"),
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"General Public License as published by the Free Software Foundation, either version {version} of the "
            "License, or (at your option) any later version.",
            0.8,
            ("GNU General", f"version {version}"),
        )
        for version in (2, 3)
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.8,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        0.8,
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        0.8,
        ("Mozilla", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.8,
    ),
)

TEMPLATES = (*BASE_PHRASES, *STATEMENTS, *NOTICES)
