import random
import re

import pytest

from burnshed.llm.license_texts import LICENSE_TEMPLATES, LicenseTemplate
from burnshed.llm.licenses import scan_licenses
from burnshed.llm.queries import license_findings
from burnshed.llm.statements import LICENSE_PHRASES_SQL
from tests.helpers import assert_frames_equal, to_pandas
from tests.llm.samples import documents, make_edge_case_rows, prose, rows_of, words


def tokenize(text):
    return re.findall("[a-z0-9]+", text.lower())


def collect_license_matches(spark, texts, **options):
    return rows_of(
        scan_licenses(documents(spark, enumerate(texts)), **options).orderBy("doc_id")
    )


def min_substring_edit_distance(template, text):
    """Return the minimum edit distance between the template and any substring of the text."""
    row = [0] * (len(text) + 1)
    for i, template_word in enumerate(template, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != template_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_detects_every_template_at_correct_position(spark):
    texts = [
        f"{prose(20, n)}\n{template.text.upper().replace(' ', ' * ')}\n{prose(20, -n)}"
        for n, template in enumerate(LICENSE_TEMPLATES)
    ]
    for row, template in zip(
        collect_license_matches(spark, texts), LICENSE_TEMPLATES, strict=True
    ):
        last_word = 19 + len(tokenize(template.text))
        assert row["matches"] == [
            {
                "label": template.label,
                "first_word": 20,
                "last_word": last_word,
                "similarity": 1.0,
            }
        ]
        assert template.label in row["labels"].split(",") and row["score"] == 1


def test_voting_matches_full_text_alignment(spark, cluster_sized):
    # The license text is intentionally corrupted.
    rng = random.Random(0)
    template = tokenize(LICENSE_TEMPLATES[0].text)
    texts = []
    for seed in range(150):
        mutated = list(template)
        for _ in range(seed % 20):
            pos = rng.randrange(len(mutated))
            mutated[pos : pos + 1] = rng.choice(
                [[], ["other"], ["extra", mutated[pos]]]
            )
        texts.append(words(seed % 7, seed) + mutated + words(30, -seed))
    distances = [min_substring_edit_distance(template, text) for text in texts]
    expected = [
        1 - edits / len(template) if edits <= len(template) // 5 else 0
        for edits in distances
    ]
    assert [
        row["score"] for row in collect_license_matches(spark, map(" ".join, texts))
    ] == expected
    assert 0 in expected and len(set(expected)) > 10


def test_template_without_license_name_tolerates_edit_at_any_word(spark):
    # Synthetic test data: the license texts are intentionally corrupted.
    texts, expected = [], []
    for label in ("mit", "bsd", "isc", "unlicense"):
        template = tokenize(
            next(
                template.text
                for template in LICENSE_TEMPLATES
                if template.label == label
            )
        )
        for pos in range(len(template)):
            for edit in ([], ["other"]):
                texts.append(" ".join(template[:pos] + edit + template[pos + 1 :]))
                expected.append((label, 1 - 1 / len(template)))
    assert [
        (row["labels"], row["score"]) for row in collect_license_matches(spark, texts)
    ] == expected


def test_every_template_tolerates_single_edit_outside_keywords(spark):
    # Synthetic test data: the license texts are intentionally corrupted.
    cases = []
    for template in LICENSE_TEMPLATES:
        tokens = tokenize(template.text)
        for pos, word in enumerate(tokens if len(tokens) >= 5 else ()):
            edits = [["extra", word]] + [[], ["other"]] * (
                word not in tokenize(template.key_words or "")
            )
            cases += [
                (template, tokens[:pos] + edit + tokens[pos + 1 :]) for edit in edits
            ]
    actual = collect_license_matches(spark, [" ".join(text) for _, text in cases])
    for (template, text), row in zip(cases, actual, strict=True):
        assert [match["label"] for match in row["matches"]] == [template.label], text
        label_variants = [
            tokenize(other.text)
            for other in LICENSE_TEMPLATES
            if other.label == template.label
        ]
        assert row["score"] in [
            1 - min_substring_edit_distance(tokens, text) / len(tokens)
            for tokens in label_variants
        ]


def test_labels_license_variants_correctly(spark):
    apache = next(
        template.text for template in LICENSE_TEMPLATES if template.label == "apache"
    )
    gpl = next(
        template.text for template in LICENSE_TEMPLATES if template.label == "gpl"
    )
    cases = {
        **{
            f"released under CC {kind.upper()} 4.0": f"cc-{kind}"
            for kind in ("by", "by-nd", "by-nc-nd", "by-nc-sa")
        },
        "released under CC BY-NC": "cc-by-nc",
        "released under CC BY-SA": "cc-by-sa",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "Licensed under the Creative Commons Attribution-NoDerivs 3.0 License": "cc-by-nd",
        **{
            apache.replace("Apache License", f"Apache {name}"): "apache"
            for name in ("Software License", "Licence")
        },
        apache.replace("Apache License", "Apache 2.0 License"): "apache",
        **{
            gpl.replace("GNU", f"GNU {name}"): label
            for name, label in (("Lesser", "lgpl"), ("Affero", "agpl"))
        },
        "SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "SPDX-License-Identifier: AGPL-3.0-or-later": "agpl",
    }
    labels = [
        ",".join(match["label"] for match in row["matches"])
        for row in collect_license_matches(spark, cases)
    ]
    assert labels == list(cases.values())


def test_only_license_name_requires_exact_match(spark):
    # These notices are synthetic test data.
    cases = {
        "SPDX-License-Id: Apache-2.0": "apache",
        "SPDX-License-Identifier: Imaginary-2.0": "",
    }
    assert [row["labels"] for row in collect_license_matches(spark, cases)] == list(
        cases.values()
    )


def test_handles_near_misses_and_adjacent_notices(spark):
    cases = {
        "Licensed under the Imaginary License, Version 2.0": ("", "", 0),
        "Released under the table; a permit license is required": ("", "", 0),
        "the MIT-license, the Apache\nLicense": ("apache,mit", "apache,mit", 0),
        "All rights reserved. All rights reserved. Licensed under CC BY-NC 4.0": (
            "",
            "all-rights-reserved,cc-by-nc",
            3,
        ),
        next(
            template.text for template in LICENSE_TEMPLATES if template.label == "lgpl"
        ): ("gpl", "gpl,lgpl", 1),
    }
    actual = collect_license_matches(spark, cases)
    assert [
        (row["base_labels"], row["labels"], len(row["matches"])) for row in actual
    ] == list(cases.values())
    assert (actual[2]["n_base"], actual[2]["first_word"], actual[2]["last_word"]) == (
        2,
        1,
        4,
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    notice = "Released under the MIT License"
    rows = [
        *make_edge_case_rows(),
        (7, "ends with mit"),
        (8, "license starts"),
        (None, notice),
        (None, notice),
        (101, f"{prose(100_000, 5)} {notice}"),
    ]
    actual = rows_of(
        scan_licenses(documents(spark, rows, "row", "labels", "spans", "grams"))
    )
    hits = [row for row in actual if row["labels"]]
    assert len(actual) == len(rows) and {
        (row["labels"], row["score"], row["n_base"]) for row in hits
    } == {("mit", 1, 1)}
    assert sorted((row["first_word"], row["doc_id"]) for row in hits) == [
        (3, None),
        (3, None),
        (100_003, 101),
    ]
    assert all(
        (row["first_word"], row["score"], row["matches"]) == (None, 0, [])
        for row in actual
        if not row["labels"]
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_missing_its_keywords(spark):
    with pytest.raises(ValueError, match="key words"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("x", "absent", "some other words")]
        )


def test_job_matches_reference_sql(spark, data_dir, corpus_sql):
    result = to_pandas(license_findings(spark, data_dir))
    expected = corpus_sql(LICENSE_PHRASES_SQL)
    assert_frames_equal(result[expected.columns], expected, ["doc_id"])
    assert all(
        set(base.split(",")) - {""} <= set(labels.split(","))
        for base, labels in zip(result.base_labels, result.labels)
    )
