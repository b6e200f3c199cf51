import re

import pytest

from citescope.llm.licenses import scan_licenses, train_license_model
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    texts_by_id,
)

# None of these appear in the training data. The companies and the Frobnitz licence are fictional.
NOTICES = {
    "This project is released under the terms of the MIT license.": ["MIT"],
    '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except': [
        "Apache"
    ],
    "You can redistribute it under the terms of the GNU\nGeneral Public License as published by the FSF.": [
        "GPL"
    ],
    "The library is licensed under the GNU Lesser General Public License v2.1.": [
        "LGPL"
    ],
    "Photos are licensed under CC BY-SA 4.0 unless noted.": ["CC-BY-SA"],
    "Our data is licensed under CC BY-NC 4.0!": ["CC-BY-NC"],
    "The article is licensed under CC BY 4.0 worldwide.": ["CC-BY"],
    "© 2020 Acme Pumps. ALL RIGHTS RESERVED": ["proprietary"],
    "// SPDX-License-Identifier: BSD-3-Clause\n\nIcons: released under the Unlicense.": [
        "BSD",
        "public-domain",
    ],
    "This work is licensed under the Frobnitz Community License.": ["unknown"],
    "Sie fuhr mit ihm zum MIT, und er kam mit.": [],
    "An Apache helicopter landed near the public library.": [],
    "He showed his fishing license to the warden.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *enumerate(map(prose, range(40)))])
    )


def test_classifies_unseen_notices_without_false_positives(spark, model):
    texts = [
        f"{prose(seed, 36)}\n{notice}\n\n{prose(seed + 50, 36)}"
        for seed, notice in enumerate(NOTICES)
    ]
    rows = sorted(
        scan_licenses(make_documents_df(spark, list(enumerate(texts))), model).collect()
    )
    assert dict(zip(NOTICES, (row.licenses for row in rows))) == NOTICES
    assert [notice.paragraph for notice in rows[8].notices] == [1, 2]
    classified_notices = [
        notice for row in rows for notice in row.notices if notice.family != "unknown"
    ]
    assert all(
        0.6 <= notice.probability <= 1 and notice.similarity >= 0.7
        for notice in classified_notices
    )


def test_edge_case_rows_have_no_license_and_long_text_is_fully_scanned(spark, model):
    rows = [*EDGE_CASE_ROWS, (7, f"{LONG_TEXT}.\nReleased under the MIT License.")]
    result_df = scan_licenses(make_documents_df(spark, rows), model)
    expected = [
        (doc_id, ["MIT"] if doc_id == 7 else []) for doc_id in texts_by_id(rows)
    ]
    assert (
        sorted(map(tuple, result_df.select("doc_id", "licenses").collect())) == expected
    )


def test_handles_empty_input_and_scans_without_python_workers(spark, capsys):
    docs = make_documents_df(spark, [])
    model = train_license_model(docs)
    assert scan_licenses(docs, model).collect() == []
    scan_licenses(make_documents_df(spark, [(1, "text")]), model).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
