"""Language identification on the documents, and on texts made up of invented words."""

from __future__ import annotations

import random
import zlib

from paytrail.llm import language


def test_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    rows = language.identify_languages(docs).collect()
    assert len(rows) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and truth[r.doc_id]]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) > 0.98 * len(held)


def test_odd_texts_and_outliers(spark):
    rng = random.Random(1)
    speak = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randrange(2, 9))) for _ in range(60))
    rows = [(i, speak("aeiounst" if i % 2 else "ökßwzx"), "va" if i % 2 else "kö") for i in range(300)]
    rows += [(900, None, "va"), (901, "", "va"), (902, " 12 .,!\n", None), (903, "٣٤", "va"), (904, speak("本日語中国"), None), (None, "sonia", "va"), (905, speak("aeiounst") * 4000, None)]
    rows += rows[:5]
    docs = spark.createDataFrame([(*r, True, 0.5) for r in rows], "doc_id long, text string, lang string, held_out boolean, score double")
    found = language.identify_languages(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[i].lang_pred == ("va" if i % 2 else "kö") for i in range(300))
    assert {by_id[i].lang_pred for i in (900, 901, 902, 903)} == {"und"}
    assert by_id[904].outlier and by_id[None].lang_pred == by_id[905].lang_pred == "va" and not by_id[905].outlier
    assert {r.lang_pred for r in language.identify_languages(docs.withColumn("lang", docs.lang.substr(9, 1)).where("doc_id > 902")).collect()} <= {"und", ""}
    assert language.identify_languages(docs.where("false")).count() == 0
