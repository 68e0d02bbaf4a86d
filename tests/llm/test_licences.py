from candela.llm.licences import APACHE, APACHE_COPY, APACHE_REST, GNU, GNU_REST, HEADERS, TEXTS, scan_licences
from tests.llm.corpus import prose


def test_nearest_directory_gives_the_licence(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/x/one.txt", prose(1, 50)),
        (3, "a/b/COPYING", "Licensed under the Apache License,\nVersion 2.0."),
        (4, "a/b/c/two.txt", prose(2, 50)),
        (5, "a/b/c/three.txt", prose(3, 20) + "\nLicensed under CC BY-NC 4.0.\n" + prose(4, 20)),
        (6, "ab/four.txt", "The work of this person is under a version of the sea"),
        (7, "top.txt", None), (8, None, ""), (None, "a/b/LICENSE.txt", "no notice"), (2, "a/x/one.txt", prose(1, 50)),
    ]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.licence, r.declared_in) for r in found} == {
        (1, "MIT", None), (2, "MIT", "a"), (3, "Apache-2.0", None), (4, "Apache-2.0", "a/b"), (5, "CC-BY-NC-4.0", None),
        (6, None, None), (7, None, None), (8, None, None), (None, "Apache-2.0", "a/b"),
    }


def test_common_words_beside_a_notice_weigh_little(spark):
    rows = [(k, f"{k}.txt", prose(k, 20) + (" this project" if k % 10 == 0 else "")) for k in range(3000)]
    rows += [(5000, "a.txt", "This project is released under the MIT License."), (5001, "b.txt", "Six quokkas swam past Zanzibar: released under the MIT License.")]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).where("own is not null").collect()
    assert [(r.doc_id, r.own) for r in found] == [(5000, "MIT")]
    assert found[0].cosine > 0.85


def test_headers_titles_and_whole_licence_files(spark):
    def comment(text, mark):
        return "\n".join(f"{mark} {line}" for line in text.split("\n"))

    apache = f"Copyright 2020 A. Person\n\n{APACHE}\n{APACHE_COPY}\n\n{APACHE_REST}"
    gnu = f"{GNU}\n\n{GNU_REST}"
    forms = [
        ("MIT", "Licensed under the MIT License."), ("MIT", "MIT License"), ("MIT", " ".join(HEADERS[-1][1].split())),
        ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n\nVersion 3, 29 June 2007"), ("Apache-2.0", " ".join(APACHE.split())),
        ("Apache-2.0", comment(apache, "#") + "\nimport os\n" + prose(8, 300)),
        ("LGPL-2.1", comment(gnu.format("Lesser General Public License", "2.1"), " *") + "\n\n" + prose(9, 300)),
        *((path.stem, path.read_text()) for path in TEXTS.glob("*.txt")),
        *((path.stem, "Copyright (c) 2021 A. Person\n\n" + path.read_text().split("\n\n", 2)[2]) for path in TEXTS.glob("MIT.txt")),
    ]
    rows = [(k, f"d{k}/LICENSE", text) for k, (_, text) in enumerate(forms)] + [(k, f"d{k - 1000}/x.txt", prose(k, 40)) for k in range(1000, 2000)]
    found = {r.doc_id: r.licence for r in scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert [found[k] for k in range(len(forms))] == [name for name, _ in forms]
    assert [found[1000 + k] for k in range(len(forms) + 1)] == [*(name for name, _ in forms), None]


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0
