"""License notice templates used to train and validate the classifier."""


def _build_gnu_names(name: str, abbreviation: str, *versions: str) -> list[str]:
    versioned_names = [
        f"{name}, version {version.removesuffix('.0')}" for version in versions
    ]
    return [
        name,
        *versioned_names,
        f"GNU {abbreviation}",
        *(f"{abbreviation}-{version}" for version in versions),
    ]


def _build_creative_commons_names(abbreviation: str, terms: str) -> list[str]:
    return [
        f"CC {abbreviation} 4.0",
        f"CC {abbreviation} 3.0",
        f"Creative Commons {terms} 4.0 International",
    ]


# Common names for the licenses in each family.
LICENSE_NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "bsd": ["BSD License", "BSD-2-Clause", "BSD-3-Clause"],
    "cc-by": _build_creative_commons_names("BY", "Attribution"),
    "cc-by-nc": _build_creative_commons_names("BY-NC", "Attribution-NonCommercial")
    + _build_creative_commons_names("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "cc-by-nd": _build_creative_commons_names("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-sa": _build_creative_commons_names("BY-SA", "Attribution-ShareAlike"),
    "agpl": _build_gnu_names("GNU Affero General Public License", "AGPL", "3.0"),
    "gpl": _build_gnu_names("GNU General Public License", "GPL", "2.0", "3.0"),
    "lgpl": _build_gnu_names("GNU Lesser General Public License", "LGPL", "2.1", "3.0"),
    "mit": ["MIT License", "MIT"],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0 1.0", "Unlicense"],
}
# Licenses outside these families, so the classifier learns that a template alone implies no label.
OTHER_LICENSE_NAMES = [
    "Eclipse Public License",
    "Artistic License 2.0",
    "vendor's license",
    "same terms",
]
SENTENCE_TEMPLATES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Available under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "SPDX-License-Identifier: {}",
]
# Excerpts from the standard license notices.
NOTICES = {
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ],
} | {
    family: [
        "is free software: you can redistribute it and/or modify it under the terms of the"
        f" {LICENSE_NAMES[family][0]} as published by the Free Software Foundation, either version 3"
    ]
    for family in ("agpl", "gpl", "lgpl")
}
# Hard negatives: sentences that use license vocabulary but do not grant or reserve any rights.
NON_LICENSE_MENTIONS = [
    "She studied at MIT before she got her driving license.",
    "The Apache web server was released in version 2.0 long ago.",
    "All seats are reserved, and the rights of passengers are listed below.",
    "The park is open to the general public.",
    "He was released under the supervision of a licensed doctor.",
    "This work is distributed over the teams under the new plan.",
    "Which is better for a small project, the GPL or the BSD license?",
    "The GNU project and Mozilla make free software.",
    "Creative Commons is an organization, and its domain is public.",
    "Please CC me by Monday.",
]

UNKNOWN = "unknown"
TEMPLATES = {
    family: [
        template.format(name)
        for name in LICENSE_NAMES.get(family, [])
        for template in SENTENCE_TEMPLATES
    ]
    + NOTICES.get(family, [])
    for family in sorted(LICENSE_NAMES | NOTICES)
}
NEGATIVE_EXAMPLES = [
    template.format(name)
    for name in OTHER_LICENSE_NAMES
    for template in SENTENCE_TEMPLATES
] + NON_LICENSE_MENTIONS
