"""Personal data by pattern against plain expressions, and by labelers on held-out lines. All persons are made up."""

import random

from tagledger.llm import personal_data, queries
from tests.llm import brute


def _lines(count, seed):
    """Invented lines as (text, personal part or None)."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeilnorst", k=rng.randint(3, 8)))
    number = lambda *sizes: [str(rng.randrange(10 ** (n - 1), 10 ** n)) for n in sizes]
    given = sorted(personal_data.GIVEN_NAMES)
    out = []
    for _ in range(count):
        first, last = rng.choice(given).title(), word().title()
        unknown = word().title()
        text, part = rng.choice([
            lambda: ("please contact {} about it", f"{first} {last}"),
            lambda: ("yesterday Mr {} wrote to us", f"{unknown} {last}"),
            lambda: ("she lives at {}, near here", f"{number(3)[0]} {last} Street"),
            lambda: ("wohnt in der {} seit", f"{last}straße {number(2)[0]}"),
            lambda: ("phone: {} at night", "({}) {}-{}".format(*number(3, 3, 4))),
            lambda: ("her ssn {} was lost", "{}-{}-{}".format(*number(3, 2, 4))),
            lambda: ("the visit to The {} Museum".format(last), None),
            lambda: ("order number {} {} km".format(*number(9, 3)), None),
            lambda: ("page 12 of {} University Press".format(first), None),
            lambda: (f"invoice 2024-05-{number(2)[0]} phone {word()}", None),
            lambda: (" ".join(word() for _ in range(6)), None),
        ])()
        out.append((f"{word()} {text.format(part)} {word()}", part))
    return out


def test_patterns_equal_plain_expressions():
    rng = random.Random(4)
    texts = ["a@b.c@d.e, x..y@z-1.com. @no.local a@b", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004", "4111 1111 1111 1111 and 4111-1111-1111-1112",
             "+1 (555) 010-9999, +44 20 7946 0958. ++123", "9" * 900, "x" * 9000 + "@a.b", "\U0001F600 a@b.cd", ""]
    texts += ["".join(rng.choices("0123456789.+ -()@ab", k=60)) for _ in range(3000)]
    for text in texts:
        found = [(a, personal_data.KINDS.index(k), b) for a, b, k in personal_data.pattern_spans(text)]
        assert found == brute.personal_spans(text)


def test_labelers_teach_a_classifier(spark):
    lines = _lines(3000, 1)
    table = spark.createDataFrame([(t, "clash") for t, _ in lines], "text string, spans string")
    classifier = personal_data.fit_classifier(table)
    held_out = _lines(1000, 2)
    right = sum([t[a:b] for a, b, _ in personal_data.personal_spans(t, classifier)] == ([p] if p else []) for t, p in held_out)
    assert right >= 0.95 * len(held_out)
    assert personal_data.find_personal_data(table).where("size(spans) > 0 AND row.spans = 'clash'").count() > 1000


def test_query_keeps_what_patterns_find(spark, scratch):
    texts = [None, "", "mail a.b@mail.example.com or +1 (555) 555-0100", "Dear Maria Lopez, 10.0.0.1", "4111111111111111 x", "plain words"]
    texts += [t for t, _ in _lines(50, 3)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for r in queries.personal_data_in_documents(spark, scratch).collect():
        fixed = [f"{brute.PERSONAL[k][0]}:{a}:{b}" for a, k, b in brute.personal_spans(texts[r.doc_id])]
        assert r.base_sha256 == brute.sha256(",".join(fixed)) and set(fixed) <= set(r.spans.split(",")) | {""}
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(fixed)
    assert personal_data.find_personal_data(spark.createDataFrame([], "text string")).count() == 0
