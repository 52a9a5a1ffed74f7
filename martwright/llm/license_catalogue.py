"""Load reference license texts from the bundled short licenses and notices or a custom folder."""

from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    explode,
    inline,
    lit,
    regexp_replace,
)

# License names used in one-line notices, keyed by SPDX id.
LICENSE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": [],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-2.0": [
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, version 2.0",
    ],
    "Unlicense": ["the Unlicense"],
    "Zlib": ["the zlib License"],
}
GNU_LICENSES = {
    "GPL": ("General Public License", ["2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("Affero General Public License", ["3.0"]),
}
CREATIVE_COMMONS_TERMS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
CREATIVE_COMMONS_VERSIONS = ["2.0", "3.0", "4.0"]

# Notices follow the template "<subject> <verb> under <license name>".
NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
]
NOTICE_VERBS = ["licensed", "released", "distributed", "available"]

ALL_RIGHTS_RESERVED_LICENSE = ("LicenseRef-All-Rights-Reserved", "All rights reserved.")


def bundled_licenses(spark: SparkSession) -> DataFrame:
    """Return `license_id` and `text` of common short licenses, file headers and one-line notices."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    texts = [(file.stem, file.read_text(encoding="utf-8")) for file in files]
    # The first line of a bundled file is its title, which copies may omit.
    untitled = [(license_id, text.partition("\n")[2]) for license_id, text in texts]
    names = _build_license_names()
    tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}") for license_id in names
    ]
    aliases = [
        (spdx_id, name)
        for spdx_id, titles in names.items()
        for name in (spdx_id, *titles)
    ]

    prefixes = [
        f"{subject} {verb} under "
        for subject, verb in product(NOTICE_SUBJECTS, NOTICE_VERBS)
    ]
    notices = _create_literal_df(spark, aliases).withColumn(
        "lead", explode(lit(prefixes))
    )
    notices = notices.select("license_id", concat("lead", "text").alias("text"))
    return _create_literal_df(
        spark, [*texts, *untitled, *tags, ALL_RIGHTS_RESERVED_LICENSE]
    ).union(notices)


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read `license_id` and `text` from `<license id>.txt` files, as in the SPDX license list."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_id.alias("license_id"), col("value").alias("text"))


def _build_license_names() -> dict[str, list[str]]:
    names = dict(LICENSE_NAMES)
    for family, (title, versions) in GNU_LICENSES.items():
        for version in versions:
            variants = product(
                (", version ", " v"), {version, version.removesuffix(".0")}
            )
            names[f"{family}-{version}-only"] = [
                f"the GNU {title}{sep}{v}" for sep, v in variants
            ]
    for terms, version in product(CREATIVE_COMMONS_TERMS, CREATIVE_COMMONS_VERSIONS):
        names[f"CC-{terms}-{version}"] = []
    return names


def _create_literal_df(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    """Create a DataFrame from query plan literals, so the executors need no Python workers."""
    ids, texts = (lit(list(column)) for column in zip(*rows))
    entries = inline(arrays_zip(ids, texts)).alias("license_id", "text")
    return spark.range(1, numPartitions=1).select(entries)
