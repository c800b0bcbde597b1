"""Reference licence texts, as DataFrames with ``license`` (an SPDX identifier) and ``text`` columns."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.literals import create_literal_df

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Names and aliases of common licences, keyed by SPDX identifier.
LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    **{
        f"CC-{terms}-{version}": [f"CC {terms} {version}"]
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    },
}

# Components of the prefix of a one-line notice, e.g. "This work is licensed under the ...".
_SUBJECTS = ("", "This work is", "This software is", "This project is")
_VERBS = ("licensed under", "released under", "distributed under")
_ARTICLES = ("", "the")

_FILE_SUFFIX = r"(\.header)?\.txt$"


def load_built_in_licenses(spark: SparkSession) -> DataFrame:
    """Load the bundled short licences and file headers, with and without titles, plus common one-line notices."""
    rows = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    for file in (files(__package__) / "license_texts").iterdir():
        spdx_id, text = re.sub(_FILE_SUFFIX, "", file.name), file.read_text(
            encoding="utf-8"
        )
        titles = [
            f"{article} {name}"
            for article in _ARTICLES
            for name in LICENSE_NAMES.get(spdx_id, [])
        ]
        rows += [(spdx_id, f"{title}\n\n{text}") for title in ["", *titles]]
    prefixes = [
        f"{subject} {verb} {article}"
        for subject in _SUBJECTS
        for verb in _VERBS
        for article in _ARTICLES
    ]
    for spdx_id, names in LICENSE_NAMES.items():
        rows.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        rows += [(spdx_id, f"{prefix} {name}") for prefix in prefixes for name in names]
    return create_literal_df(spark, rows, "license string, text string")


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read licence texts from a folder of files named ``<identifier>.txt``, as in the SPDX licence list."""
    texts = spark.read.text(folder, wholetext=True)
    spdx_id = F.regexp_replace("_metadata.file_name", _FILE_SUFFIX, "")
    return texts.select(spdx_id.alias("license"), F.col("value").alias("text"))
