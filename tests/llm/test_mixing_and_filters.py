from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from paytrail.llm import curriculum, fertility, host_rank, jobs


def test_mix_reaches_its_targets(spark, odd_docs):
    rows = curriculum.plan_mix(odd_docs, schedules={"s1": [0, 1]}).collect()
    docs = {r.doc_id: r for r in odd_docs.collect()}
    sizes = Counter()
    for r in docs.values():
        sizes[r.source] += len((r.text or "").encode().split())
    names = sorted((s for s in sizes if s), key=str) + [None]
    targets = dict(zip(names, curriculum.fill_targets([sizes[s] for s in names], [1, 2, 3, 1, 2], 3)))
    assert math.isclose(sum(targets.values()), sum(sizes.values()))
    taken = Counter()
    for r in rows:
        assert (r.size, r.source_size) == (len((docs[r.doc_id].text or "").encode().split()), sizes[r.source])
        assert math.isclose(r.target, targets[r.source]) and r.taken <= 3 * r.size
        taken[r.source] += r.taken
        assert all(0 <= p <= 1 for p in r.positions) and (r.source != "s1" or all(p >= 0.5 for p in r.positions))
    assert len(rows) == len(docs) and all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert sorted(rows) == sorted(curriculum.plan_mix(odd_docs.repartition(7), schedules={"s1": [0, 1]}).collect())
    assert curriculum.mix_documents(odd_docs).columns == odd_docs.columns
    assert curriculum.plan_mix(odd_docs.where("false")).count() == 0


def test_planned_mix_changes_over_training(spark, sf_dir, odd_docs):
    plan = jobs.plan_source_mix(spark, sf_dir).collect()
    early, late, taken = Counter(), Counter(), Counter()
    for r in plan:
        early[r.source] += sum(p < 1 / 3 for p in r.positions)
        late[r.source] += sum(p >= 2 / 3 for p in r.positions)
        taken[r.source] += r.taken
    names = sorted(taken)
    assert all(early[s] > 2 * late[s] for s in names[::3]) and all(late[s] > early[s] for s in names[2::3])
    assert all(abs(taken[r.source] - r.target) <= 1 for r in plan)
    assert all(p >= 0.5 for r in curriculum.plan_mix(odd_docs, schedules=[[0, 1]]).collect() for p in r.positions)


def test_excess_over_the_cap_is_shared_again():
    assert curriculum.fill_targets([10, 100, 100], [1, 1, 1], 3) == [30, 90, 90]
    assert curriculum.fill_targets([0, 5], [3, 1], 3) == [0, 5]


def test_text_counts_match_plain_rules(spark, odd_docs):
    got = {r.doc_id: r for r in fertility.judge(odd_docs).collect()}
    for r in odd_docs.collect():
        text = r.text or ""
        words = [w.decode() for w in text.encode().split()]
        lines = [x for x in text.split("\n") if x.encode().split()]
        grams = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for k in range(3)}
        g = got[r.doc_id]
        assert (g.n_words, g.word_chars, g.n_symbols, g.n_dup_lines, g.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert g.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (g.base_failed and g.kept)


def test_bands_reject_symbol_noise(spark):
    prose = ("The harbour was quiet when the first boats came back, and nobody on the pier seemed to notice that one was missing. "
             "Later that evening a fisherman told the story differently, with a storm, a broken mast and a long swim home in the dark. "
             "His daughter wrote it down anyway, since every version deserved a page of its own in the old blue notebook.")
    noise = " ".join(f"{w}{'&&&' if i % 2 else '***'}" for i, w in enumerate(prose.split() * 3))
    docs = spark.createDataFrame([(1, prose), (2, noise), (3, "\x07\x01 " * 80)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in fertility.judge(docs).collect()} == {1: True, 2: False, 3: False}


def test_clean_text_of_letter_spelled_scripts_is_kept(spark):
    texts = {
        "arabic": "يولد جميع الناس أحرارا متساوين في الكرامة والحقوق. وقد وهبوا عقلا وضميرا وعليهم أن يعامل بعضهم بعضا بروح الإخاء. "
                  "لكل إنسان حق التمتع بكافة الحقوق والحريات الواردة في هذا الإعلان، دون أي تمييز، كالتمييز بسبب العنصر أو اللون أو الجنس "
                  "أو اللغة أو الدين أو الرأي السياسي أو أي رأي آخر، أو الأصل الوطني أو الاجتماعي أو الثروة أو الميلاد أو أي وضع آخر.",
        "greek": "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα. Είναι προικισμένοι με λογική και "
                 "συνείδηση, και οφείλουν να συμπεριφέρονται μεταξύ τους με πνεύμα αδελφοσύνης. Κάθε άνθρωπος δικαιούται να επικαλείται όλα "
                 "τα δικαιώματα και όλες τις ελευθερίες που προκηρύσσει η παρούσα Διακήρυξη, χωρίς καμία απολύτως διάκριση, ειδικότερα ως "
                 "προς τη φυλή, το χρώμα, το φύλο, τη γλώσσα, τις θρησκείες, τις πολιτικές ή οποιεσδήποτε άλλες πεποιθήσεις.",
        "hebrew": "כל בני האדם נולדו בני חורין ושווים בערכם ובזכויותיהם. כולם חוננו בתבונה ובמצפון, לפיכך חובה עליהם לנהוג איש ברעהו ברוח "
                  "של אחווה. כל אדם זכאי לזכויות ולחרויות שנקבעו בהכרזה זו ללא הפליה כלשהי מטעמי גזע, צבע, מין, לשון, דת, דעה פוליטית או "
                  "דעה בבעיות אחרות, בגלל מוצא לאומי או חברתי, קניין, לידה או מעמד אחר. כל אדם יש לו הזכות לחיים, לחרות ולבטחון אישי.",
        "devanagari": "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। उन्हें बुद्धि और अन्तरात्मा की देन प्राप्त है "
                      "और परस्पर उन्हें भाईचारे के भाव से बर्ताव करना चाहिए। सभी को इस घोषणा में सन्निहित सभी अधिकारों और आज़ादियों को प्राप्त करने का "
                      "हक़ है और इस मामले में जाति, वर्ण, लिंग, भाषा, धर्म, राजनीति या अन्य विचार प्रणाली के कारण भेदभाव का विचार न किया जाएगा।",
    }
    noise = " ".join("αβ"[i % 2] * (1 + i * i % 7) + "γδ"[i % 3 % 2] * (i % 5) for i in range(200))
    docs = spark.createDataFrame([*texts.items(), ("noise", noise)], "doc_id string, text string")
    got = {r.doc_id: (r.script, r.base_failed, r.kept) for r in fertility.judge(docs).collect()}
    assert got.pop("noise")[::2] == ("greek", False)
    assert got == {script: (script, False, True) for script in texts}


def test_rules_and_spread_decide_pages(spark):
    link = lambda *hosts: " ".join(f'<a HREF="https://{h}/x">' for h in hosts)
    pages = spark.createDataFrame([
        (1, "http://Good.ORG/a?b", link("friend.net", "good.org")), (2, "https://bad.com/de/1#x", link("friend.net")),
        (3, "https://farm.net/1", link("bad.com", "bad.com", "friend.net")), (4, "http://friend.net", None), (5, None, "x"),
        (6, "no host", link("bad.com")), (7, "http://a.example.org/es/1", ""), (8, "http://lonely.net/?q=://x/", None),
        (9, "http://a.example.org?x", None)], "page_id long, url string, html string")
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]
    got = {r.page_id: tuple(r)[1:] for r in host_rank.judge_pages(pages, rules).collect()}
    assert got == {1: ("good.org", "/a", "org/", "allow"), 2: ("bad.com", "/de/1", "com/de/", "block"),
                   3: ("farm.net", "/1", None, "block"), 4: ("friend.net", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("a.example.org", "/es/1", "example.org/es/", "block"),
                   8: ("lonely.net", "/", None, "allow"), 9: ("a.example.org", "", None, got[9][3])}
    assert host_rank.judge_pages(pages.where("false"), rules).count() == 0


def test_verdicts_do_not_depend_on_the_size_of_the_crawl(spark):
    link = lambda host: f'<a href="https://{host}/x">'
    schema = "page_id long, url string, html string"
    small = spark.createDataFrame([
        (1, "https://shop.com/de/1", None), (2, "https://shop.com/about", None), (3, "https://near.net/", link("shop.com")),
        (4, "https://next.net/", link("near.net")), (5, "https://far.net/", link("next.net")), (6, "https://end.net/", link("far.net")),
        (7, "https://mixed.com/de/1", None), (8, "https://mixed.com/fr/1", None), (9, "https://mixed.com/fr/2", None),
        (10, "https://mixed.com/about", None), (11, "https://even.com/fr/1", None), (12, "https://even.com/de/1", None),
        (13, "https://even.com/about", None)], schema)
    more = lambda language, n: spark.range(100, 100 + n).select(
        F.col("id").alias("page_id"), F.format_string(f"https://big%d.com/{language}/%d", F.col("id") % 7, "id").alias("url"), F.lit(None).cast("string").alias("html"))
    rules = [("com/de/", "block"), ("com/fr/", "allow")]
    judged = lambda pages: {r.page_id: r.verdict for r in host_rank.judge_pages(pages, rules).where("page_id < 100").collect()}
    got = judged(small)
    assert {k for k, v in got.items() if v == "block"} == {1, 2, 3, 4, 5, 6, 7, 12}
    assert judged(small.unionByName(more("de", 400_000))) == got
    assert judged(small.unionByName(more("fr", 1_000))) == got
