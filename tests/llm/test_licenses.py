from pyspark.sql import functions as F

from cohortlake.llm import licenses
from cohortlake.llm.license_templates import HEADERS, TEXTS, templates


def scan(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", licenses.stated_licenses(F.col("text")).alias("p")).collect()
    return [[(round(p.similarity, 3), p.license) for p in r.p] for r in sorted(rows, key=lambda r: r.i)]


def plain(passage):
    """Best licence and its Dice coefficient, by comparing with every template."""
    own = set(licenses.template_pairs(passage))
    scores = [(round(2 * len(own & p) / (len(own) + len(p)), 3), name) for name, text in templates() if (p := set(licenses.template_pairs(text)))]
    return [max(scores)] if own and max(scores)[0] >= licenses.LEAST_LIKENESS else []


def test_lines_equal_brute_force(spark):
    lines = [text for _, text in templates()[::5]] + [
        "Licensed under the Apache License, Version 2.0.", "Released under the MIT License.", "released  under MIT license", "Licensed under nothing at all",
        "This work is licensed under the GNU General Public License, version 3.", "the license", "Lizenziert unter der MIT License", "Licensed under CC BY-NC 4.0."]
    assert scan(spark, lines) == [plain(line) for line in lines]


def test_texts_over_many_lines_and_within_documents(spark):
    mit = TEXTS["MIT"].replace(". ", ".\n")
    texts = [mit, f"About this work\n\n{mit}\n\nMore words follow here", f"Some prose first.\nReleased under the MIT License.\n{'More prose. ' * 9000}", None, "", "\n\n", "word"]
    assert [[name for _, name in found] for found in scan(spark, texts)] == [["MIT"], ["MIT"], ["MIT"], [], [], [], []]


def slid(text):
    """Licences whose template, slid over the whole text, is like some stretch, with the highest likeness of all."""
    pairs, scores = licenses.template_pairs(text), []
    for name, template in templates():
        own = licenses.template_pairs(template)
        for start in range(len(pairs)):
            if pairs[start] in own:
                stretch = set(pairs[start:start + len(own)])
                scores.append((round(2 * len(stretch & set(own)) / (len(stretch) + len(set(own))), 3), name))
    return max((score for score in scores if score[0] >= licenses.LEAST_LIKENESS), default=None)


def test_licences_across_paragraphs_and_inside_sentences(spark):
    prose = "Some words about the use of this software, and of other things in the same terms. " * 5
    mit = TEXTS["MIT"].replace("The above", "\n\nThe above").replace("THE SOFTWARE IS", "\n\nTHE SOFTWARE IS")
    header = dict(reversed(HEADERS))
    texts = [f"{prose}\n\n{mit}\n\n{prose}", "This project is licensed under the MIT License, as are its parts.",
             *(f"/*\n * {header[name]}\n */\n{prose}".replace(" you ", "\n * you ") for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0", "MPL-2.0")),
             f"{TEXTS['BSD-3-Clause']} {prose}", f"{TEXTS['BSD-2-Clause']} {prose}", prose]
    found = scan(spark, texts)
    assert [own[0][1] if own else None for own in found] == [
        "MIT", "MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "BSD-3-Clause", "BSD-2-Clause", None]
    assert [own[0][0] if own else None for own in found] == [best[0] if (best := slid(text)) else None for text in texts]


def test_each_of_several_licences(spark):
    text = "Code: released under the MIT License. Texts: licensed under CC BY 4.0. " + "Nothing more to say here. " * 3 + "Code: released under the MIT License."
    assert sorted(name for _, name in scan(spark, [text])[0]) == ["CC-BY-4.0", "MIT"]


def test_documents_job(spark, small):
    rows = licenses.licenses_job(spark, small).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        want = [found[0] for line in texts[r.doc_id].split("\n") if (found := plain(line))]
        assert (r.license is not None) == bool(want) and (not want or (round(r.similarity, 3), r.license) == max(want))
