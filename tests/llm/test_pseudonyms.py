"""Pseudonyms of many made-up numbers, checked by plain Python rules for each kind.

All card, account and phone numbers here are generated for the test.
"""

import random
import re

from spendsight.llm.pseudonyms import pseudonymize


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10


def mod_97(account):
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def in_groups(text, sizes, gap=" "):
    parts, at = [], 0
    for n in sizes:
        parts.append(text[at:at + n])
        at += n
    return gap.join(p for p in parts if p)


def numbers(rng, n):
    return "".join(rng.choice("0123456789") for _ in range(n))


def cards(rng):
    for length, sizes in ((15, (4, 6, 5)), (16, (4, 4, 4, 4))):
        for _ in range(20):
            body = numbers(rng, length - 1)
            card = body + str(-luhn(body + "0") % 10)
            yield card, [card, in_groups(card, sizes), in_groups(card, sizes, "-")]


def accounts(rng):
    for country, bank, n in (("DE", "", 18), ("GB", "NWBK", 14), ("BE", "", 12), ("NO", "", 11)):
        for _ in range(10):
            body = bank + numbers(rng, n)
            account = f"{country}{98 - mod_97(country + '00' + body):02d}{body}"
            yield account, [account, in_groups(account, [4] * 9)]


def phones(rng):
    for _ in range(20):
        a, b = "30" + numbers(rng, 7), "212" + numbers(rng, 7)
        yield a, [f"+49 {a[:2]} {a[2:5]} {a[5:]}", f"+49{a}", f"+49-{a[:2]}-{a[2:5]}-{a[5:]}", f"0{a[:2]} {a[2:]}", f"0{a[:2]}/{a[2:]}"]
        yield b, [f"+1 ({b[:3]}) {b[3:6]}-{b[6:]}", f"({b[:3]}) {b[3:6]}-{b[6:]}", f"{b[:3]}-{b[3:6]}-{b[6:]}", f"{b[:3]}.{b[3:6]}.{b[6:]}"]


def replaced(spark, kinds):
    """Per value the pseudonyms of its notations, taken out of the sentences around them."""
    rows = [(value, shape, f"Call ÄB {shape} or ({i})") for i, (value, shapes) in enumerate(kinds) for shape in shapes]
    docs = spark.createDataFrame(rows, "value string, shape string, text string")
    out = {}
    for r in pseudonymize(docs, "key").collect():
        new = re.fullmatch(r"Call ÄB (.*) or \(\d+\)", r.text).group(1)
        assert re.sub("[0-9]", "9", new) == re.sub("[0-9]", "9", r.shape) or r.value[:2] == "GB", r.shape
        assert new != r.shape
        out.setdefault(r.value, []).append(new)
    return out


def test_cards_and_accounts_stay_valid_and_linked(spark):
    rng = random.Random(1)
    for kinds, valid in ((list(cards(rng)), lambda v: luhn(v) == 0), (list(accounts(rng)), lambda v: mod_97(v) == 1)):
        found = replaced(spark, kinds)
        plain = {value: {re.sub("[ -]", "", p) for p in shown} for value, shown in found.items()}
        assert all(len(p) == 1 and valid(next(iter(p))) for p in plain.values())
        assert len(set.union(*plain.values())) == len(kinds)


def test_phone_numbers_are_linked_in_all_notations(spark):
    kinds = list(phones(random.Random(2)))
    found = replaced(spark, kinds)
    prefix = {9: r"^\+49|^0", 10: r"^\+1"}
    plain = {value: {re.sub(r"\D", "", re.sub(prefix[len(value)], "", p)) for p in shown} for value, shown in found.items()}
    assert all(len(p) == 1 for p in plain.values()) and len(set.union(*plain.values())) == len(kinds)


def test_ordinary_numbers_and_neighbours_stay(spark):
    same = ["BE68 5390 0754 7035 is wrong", "4111 1111 1111 1112", "3782 822463 10006", "from 05 to 10 2024", "0.25 and 0,125",
            "order 100-200-30", "version 1.212.555.0123", "007", "0 30 12", "12 345 678", "ISO 8601", ""]
    changed = ["05 4111 1111 1111 1111", "BE68 5390 0754 7034 PAID IN"]
    rows = [(t,) for t in [*same, *changed, None]]
    out = [r.text for r in pseudonymize(spark.createDataFrame(rows, "text string").coalesce(1), "key").collect()]
    assert out[:len(same)] == same and out[-1] is None
    assert re.fullmatch(r"05 (?!4111 1)\d{4} \d{4} \d{4} \d{4}", out[-3])
    assert re.fullmatch(r"BE\d\d (?!5390)\d{4} \d{4} \d{4} PAID IN", out[-2])
