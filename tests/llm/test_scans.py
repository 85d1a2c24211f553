"""Secret and personal-data scans against plain regular expressions. All credentials and
personal data here are made up for the tests."""

import math
import random
import re

from marketframe.llm import personal_data, secret_scan
from marketframe.llm.spans import not_covered

ODD = [None, "", " \n", "a" * 200_000, "1" * 50_000, "@" * 1000, "é" * 100]


def plain_identifiers(text):
    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+",
                 lambda m: 12 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return sorted(
        (m.start(), kind, m.end())
        for kind, (pattern, valid) in kinds.items()
        for m in re.finditer(pattern, text)
        if valid(m)
    )


def test_identifiers_match_the_plain_patterns():
    draw = random.Random(1)
    for _ in range(5000):
        text = "".join(draw.choices("a1234567890 .@-+_", k=draw.choice([10, 40, 60])))
        assert sorted(personal_data.find_identifiers(text)) == plain_identifiers(text)


def test_luhn():
    assert personal_data.passes_luhn("4111111111111111")
    assert not personal_data.passes_luhn("4111111111111112")


def test_disguises_map_back_to_the_source():
    for text, kind, expected in [
        ("mail john (at) example (dot) com now", "email", "john (at) example (dot) com"),
        ("write to joe at example dot com please", "email", "joe at example dot com"),
        ("ring plus four four five five five one two three four five", "phone",
         "plus four four five five five one two three four five"),
        ("ｊｏｅ＠example.com ok", "email", "ｊｏｅ＠example.com"),
        ("jo​e@exa​mple.com", "email", "jo​e@exa​mple.com"),
    ]:
        base = personal_data.find_identifiers(text)
        added = personal_data.disguised_spans(text, base)
        assert [(k, text[start:end]) for start, k, end in added] == [(kind, expected)]
    assert personal_data.disguised_spans("meet me at noon. dot the i, one two three", []) == []


def disguised(text):
    base = personal_data.find_identifiers(text)
    return [(kind, text[start:end]) for start, kind, end in personal_data.disguised_spans(text, base)]


def test_each_disguise_of_an_address_is_found_alone():
    for address in [
        "jane at example.com", "jane AT example.com", "jane at example dot com",
        "jane at example (dot) com", "jane at example[dot]com", "jane at example < dot > com",
        "jane@example dot com", "jane@example (dot) com", "jane (at) example.com",
        "jane{at}example.com", "jane [\tat\n] example.com", "jane@\u200bexample.com",
    ]:
        assert disguised(f"write to {address}, please") == [("email", address)]
    assert disguised("look at this. Then (at noon) we dot the i") == []


def test_personal_data_of_odd_texts(make_docs):
    rows = personal_data.find_personal_data(make_docs([*ODD, "a@b.cd 1.2.3.4", "a@b.cd 1.2.3.4"])).collect()
    assert len(rows) == len(ODD) + 2
    assert [row.spans for row in rows[-2:]] == ["email:0:6,ip:7:14"] * 2
    assert all(row.spans == "" and row.n_email == 0 for row in rows[:3])
    assert personal_data.find_personal_data(make_docs([])).count() == 0


def test_secret_patterns():
    text = 'token = "abcdef1" password: short API_KEY=AKIA' + "B2" * 10 + " " + "0a" * 13
    found = [(kind, text[start:end]) for start, kind, end in sorted(secret_scan.base_spans(text))]
    assert found == [
        ("assign", 'token = "abcdef1'), ("assign", "API_KEY=AKIA" + "B2" * 10),
        ("access", "AKIA" + "B2" * 10), ("hex", "0a" * 13),
    ]
    # A match that is too short is dropped, and what it holds is not searched again.
    assert secret_scan.base_spans("secret: token : abcdefgh") == []


def test_entropy_finds_random_strings_only():
    scanner = secret_scan.SecretScanner()
    draw = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    found = sum(
        bool(scanner.added_spans("key " + "".join(draw.choices(letters, k=40)) + " end", []))
        for _ in range(200)
    )
    assert found >= 198
    for text in [
        "3f2504e0-4f89-11d3-9a0c-0305e82c3301", "donaudampfschifffahrtsgesellschaft",
        "a-long-slug-of-many-words-2024", "2024-01-02-2024-01-03-11", "a" * 40 + "1",
    ]:
        assert scanner.added_spans(text, []) == [], text


def test_random_parts_of_paths_and_slugs_are_found():
    scanner = secret_scan.SecretScanner()
    token = "k3j9x0q8z7w6v5u4t3s2"
    for text in [f"/reset/{token}/confirm", f"{token}-prod", f"my-{token}-key", f"/a/{token[:16]}/confirm"]:
        spans = scanner.added_spans(text, [])
        assert any(token[:16] in text[start:end] for start, _, end in spans), text
    for text in [
        "/users/3f2504e0-4f89-11d3-9a0c-0305e82c3301/profile", "/2024/01/02/title-of-an-article/comments",
        "/news/covid19vaccinations/what-you-need-to-know", "/img/1920x1080-wallpaper/nature",
        "/static/h264-encoder-settings/for-mp3/files", "a1-" * 50_000 + "word",
    ]:
        assert scanner.added_spans(text, []) == [], text[:80]


def test_secrets_of_odd_texts(make_docs):
    rows = secret_scan.scan_secrets(make_docs([*ODD, "secret=abcdef"])).collect()
    assert rows[-1].spans == "assign:0:13"
    assert all(row.spans == "" for row in rows[:3])
    assert secret_scan.scan_secrets(make_docs([])).count() == 0


def test_added_spans_stay_whole_unless_covered():
    taken = [(5, "x", 10), (20, "x", 25), (25, "x", 28)]
    added = [(0, "y", 5), (5, "y", 10), (6, "y", 9), (9, "y", 12), (11, "y", 20), (21, "y", 27), (24, "y", 30)]
    assert not_covered(added, taken) == [(0, "y", 5), (9, "y", 12), (11, "y", 20), (24, "y", 30)]


def test_spelled_digits_are_undone_in_runs_of_any_length():
    for kind, number in [
        ("ip", "one nine two dot one six eight dot one dot one"), ("ip", "192.168.one.one"),
        ("ip", "one zero (dot) 0 (dot) zero (dot) seven"), ("ip", "8.8.8.eight"),
        ("phone", "+44 20 seven nine four six 0958"), ("phone", "plus 44 20 7946 zero nine five eight"),
        ("phone", "+44 two zero 7946-095-eight"), ("card", "4111 1111 one one one one 1111"),
        ("card", "Four-111 1111 1111 1111"),
        ("email", "one two three four five six seven (at) example (dot) com"),
    ]:
        assert (kind, number) in disguised(f"it is {number}, I think"), number
    for text in [
        "ask one two@example.com", "joe@example.com.one two people", "one of two, 3 or four. Five dot six",
        "call +44 20 7946 0958. One of us", "nine nine nine dot one dot one dot one",
        "n\u0131ne \u017fix 1",
    ]:
        assert disguised(text) == [], text


def test_a_plain_fragment_does_not_hide_the_whole():
    for address in ["j\u043ehn@example.com", "joe@mail.example (dot) com", "jo\u200be@example.com"]:
        assert personal_data.find_identifiers(address)
        assert disguised(f"write to {address}, please") == [("email", address)]
    assert disguised("write to joe@example.com (at) noon") == []
    secret = "Zq8Kx2Vw9Lr4" + "0a1b2c3d4e5f60718293a4b5" + "Tm7Yp3Nc6Hd1"
    base = secret_scan.base_spans(secret)
    assert [kind for _, kind, _ in base] == ["hex"]
    assert secret_scan.SecretScanner().added_spans(secret, base) == [(0, "entropy", len(secret))]


def test_places_are_no_addresses():
    for text in [
        "available at example.com", "she works at amazon.com", "look at github.com", "we met at noon.Then he left",
        "arrive at node.js", "contact us at example.com", "listen to music at example.com",
    ]:
        assert disguised(text) == [], text
    for text in ["write to jane at example.com", "my e-mail address is jane at example.com", "email: jane at example.com"]:
        assert disguised(text) == [("email", "jane at example.com")], text


def test_random_letters_are_found_and_words_are_not():
    draw = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    scanner = secret_scan.SecretScanner()
    secrets = ["".join(draw.choices(letters, k=40)) for _ in range(300)]  # made up here
    assert sum(bool(scanner.added_spans(f"key {text} end", [])) for text in secrets) >= 270
    for text in [
        "getUserAccountBalanceFromDatabase", "a-long-slug-of-many-different-words", "/Articles/TheQuickBrownFoxJumps/Over",
        "Donaudampfschifffahrtsgesellschaft", "PneumonoultramicroscopicSilicovolcanoconiosis",
    ]:
        assert scanner.added_spans(text, []) == [], text


def test_sliding_entropy_equals_a_direct_calculation():
    draw = random.Random(6)
    for _ in range(300):
        text = "".join(draw.choices("abcdefxyzABCXYZ0123456789-"[draw.randint(0, 9) :], k=draw.randint(5, 45)))
        covered = set()
        for start in range(len(text) - secret_scan.WINDOW + 1):
            part = text[start : start + secret_scan.WINDOW]
            upper, lower, digit = (any(map(test, part)) for test in (str.isupper, str.islower, str.isdigit))
            if not digit:
                kind = "letters" if upper and lower else None
            elif re.fullmatch("[0-9a-fA-F]+", part):
                kind = "hex"
            else:
                kind = "mixed" if upper and lower else "one_case"
            shares = [part.count(char) / len(part) for char in set(part)]
            if kind and -sum(p * math.log2(p) for p in shares) >= secret_scan.LIMITS[kind] - 1e-12:
                covered.update(range(start, start + len(part)))
        found = {i for start, end in secret_scan.random_stretches(text) for i in range(start, end)}
        assert found == covered, text
