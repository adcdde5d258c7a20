"""Text templates for detecting licence declarations."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A text pattern for the licence `label`. Key phrases are enclosed in braces; at least one is required.

    A match must contain every key phrase verbatim and at least `min_score` of the template's total word
    weight. Words are weighted by IDF, so rare words count most.
    """

    name: str
    label: str
    wording: str
    min_score: float = 0.8


# Names of the three most common licences.
COMMON_NAME_TEMPLATES = (
    LicenseTemplate("mit_name", "mit", "{MIT License}"),
    LicenseTemplate("apache_name", "apache", "{Apache License}"),
    LicenseTemplate("gpl_name", "gpl", "{General Public License}"),
)
# Other licence names and SPDX tags.
OTHER_NAME_TEMPLATES = (
    LicenseTemplate("lgpl_name", "lgpl", "{Lesser General Public License}"),
    LicenseTemplate("agpl_name", "agpl", "{Affero General Public License}"),
    LicenseTemplate("mpl_name", "mpl", "{Mozilla Public License}"),
    LicenseTemplate("epl_name", "epl", "{Eclipse Public License}"),
    LicenseTemplate("bsd_name", "bsd", "{BSD License}"),
    LicenseTemplate("cc_name", "cc-by", "{Creative Commons Attribution}"),
    LicenseTemplate("cc_nc_name", "cc-by-nc", "{CC BY-NC}"),
    LicenseTemplate("cc_sa_name", "cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("reserved", "all-rights-reserved", "{All rights reserved}"),
    LicenseTemplate("mit_tag", "mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate("apache_tag", "apache", "{SPDX-License-Identifier: Apache}"),
    LicenseTemplate("gpl_tag", "gpl", "{SPDX-License-Identifier: GPL}"),
    LicenseTemplate("bsd_tag", "bsd", "{SPDX-License-Identifier: BSD}"),
)
# The opening sentences of the licences' standard notices.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit_notice",
        "mit",
        "{Permission is hereby granted}, {free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "apache_notice",
        "apache",
        "Licensed under the {Apache License}, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License",
    ),
    LicenseTemplate(
        "gpl_notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "{GNU General Public License} as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "bsd_notice",
        "bsd",
        "{Redistribution and use} in {source and binary forms}, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc_notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software {for any purpose} {with or without fee} "
        "is hereby granted",
    ),
    LicenseTemplate(
        "unlicense_notice",
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)
TEMPLATES = COMMON_NAME_TEMPLATES + OTHER_NAME_TEMPLATES + NOTICE_TEMPLATES
