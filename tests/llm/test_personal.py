import hashlib
import random
import re
import time

import numpy as np

from vendalytics.llm import personal, tagger


def digits(pick, n):
    return "".join(pick.choices("0123456789", k=n))


def card(pick):
    """A number made up for the test, with a valid check digit."""
    body = digits(pick, 15)
    return next(body + d for d in "0123456789" if personal._luhn(body + d))


def prose(pick, n):
    return " ".join("".join(pick.choices("abcdeinorstu", k=pick.randint(2, 8))) for _ in range(n))


def made_up(pick):
    """Personal data made up for the test."""
    return pick.choice([card(pick), f"+1 ({digits(pick, 3)}) 555-{digits(pick, 4)}", f"{prose(pick, 1)}@mail.example.com",
                        ".".join(str(pick.randint(0, 255)) for _ in range(4))])


def plain_spans(text):
    """The rules word by word, with plain patterns."""
    found = []
    for kind, pattern in enumerate([
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]):
        for match in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", match.group())
            luhn = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(number[::-1])) % 10 == 0
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in match.group().split("."))
                    or kind == 2 and 16 <= len(number) <= 19 and luhn or kind == 3 and 8 <= len(number) <= 15):
                found.append((kind, *match.span()))
    return found


def test_patterns_equal_the_plain_rules():
    pick = random.Random(1)
    for _ in range(30000):
        text = "".join(pick.choices(["a", "b.c", "@", ".", "_", "-", " ", "+", "1", "25", "7.7", "(", ")", "é", "%",
                                     "4111111111111111", "555", "@x.y", "\n"], k=pick.randint(0, 14)))
        assert personal.pattern_spans(text)[0] == plain_spans(text), text


def test_long_runs_are_read_once():
    started = time.monotonic()
    for text in ("a" * 10**6, "1" * 10**6, "a@" * 10**5, "1." * 10**5, "+1" * 10**5, "1 " * 10**5):
        personal.pattern_spans(text)
    assert time.monotonic() - started < 30


def test_gradients_equal_differences():
    pick, model = np.random.default_rng(1), tagger.Tagger(3, 1)
    model.weights = {k: w.astype(float) for k, w in model.weights.items()}
    text, tags = pick.integers(0, tagger.SYMBOLS, (1, 4)), pick.integers(0, 3, (1, 4))

    def loss():
        scores, moves = model._run(text)[4][:, 0], model.weights["moves"]
        paths = np.array(np.meshgrid(*[range(3)] * 4)).reshape(4, -1)
        def total(p):
            return sum(scores[i, p[i]] for i in range(4)) + sum(moves[p[i], p[i + 1]] for i in range(3))
        return float(np.log(np.exp(total(paths)).sum()) - total(tags[0]))

    for name, slope in model.gradients(text, tags).items():
        at, weight = np.unravel_index(np.abs(slope).argmax(), slope.shape), model.weights[name]
        sides = []
        for move in (0.01, -0.02):
            weight[at] += move
            sides.append(loss())
        weight[at] += 0.01
        assert abs((sides[0] - sides[1]) / 0.02 - slope[at]) < 1e-3, name


def test_tagger_finds_what_the_patterns_miss(spark):
    pick = random.Random(2)
    texts = [f"{prose(pick, 30)} {made_up(pick)} {prose(pick, 30)}" for _ in range(700)]
    one, two, phone = card(pick), card(pick), "+1 (123) 555-0199"
    beside = [f"{prose(pick, 9)} {a} {b} {prose(pick, 9)}" for a, b in ((one, two), (two, one), (phone, "10.20.30.40"))]
    odd = [None, "", prose(pick, 20000) + " " + one, prose(pick, 50)]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts + beside + odd)] + [(None, texts[0], "clash", 1)] * 2
    found = personal.personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string, start int")).collect()
    assert len(found) == len(rows)
    spans = {r.doc_id: r.spans for r in found}
    for i, text in enumerate(texts):
        assert [(personal.KINDS.index(s.kind), s.start, s.end) for s in spans[i] if not s.learned] == plain_spans(text)
        assert not any(s.learned for s in spans[i])
    learned = [[beside[i][s.start:s.end] for s in spans[700 + i] if s.learned] for i in range(3)]
    assert learned == [[one, two], [two, one], [phone]]
    assert [len(spans[703 + i]) for i in range(4)] == [0, 0, 1, 0]


def test_held_out_windows_are_tagged_right():
    pick = random.Random(3)
    examples = []
    for _ in range(900):
        before, data = prose(pick, 12)[-pick.randint(16, 30):] + " ", made_up(pick)
        text = (before + data + " " + prose(pick, 12))[:tagger.WINDOW]
        examples.append((text, personal._tags(tagger.WINDOW, plain_spans(text)[:1]).tobytes()))
    model = personal.train_tagger(examples[:700])
    found = model.tag(np.stack([personal.symbols(t) for t, _ in examples[700:]]))
    wanted = np.stack([np.frombuffer(t, np.uint8) for _, t in examples[700:]])
    assert (found == wanted)[:, 16:48].mean() > 0.98


def test_texts_without_personal_data(spark):
    docs = spark.createDataFrame([(1, "plain"), (2, None)], "doc_id long, text string")
    assert [len(r.spans) for r in personal.personal_data(docs).collect()] == [0, 0]
    assert personal.personal_data(docs.limit(0)).count() == 0


def test_spans_of_stored_documents(spark, tiny_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    found = personal.run_personal_data(spark, tiny_dir).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = plain_spans(texts[row.doc_id])
        joined = ",".join(f"{personal.KINDS[k]}:{start}:{end}" for k, start, end in spans)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in range(4)]
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(joined.split(",")) <= set(row.spans.split(","))
