"""Format-preserving pseudonyms for personal data in texts.

Values are found by pattern and then validated (check digits, calendar dates,
address ranges), so ordinary numbers stay as they are. A validated value is
replaced by another valid value of the same format, chosen by a keyed Feistel
permutation: equal values get equal pseudonyms in all documents, different
values never share one, and whoever holds the key can reverse it.

| kind | what is permuted | what stays |
| --- | --- | --- |
| payment card | all digits but the last, which is the new check digit | length, spacing |
| bank account (IBAN), also in groups of four | account characters by class, with new check digits | country, length, spacing |
| social security number | among all valid numbers | dashes |
| phone number with country code | digits after the country code | code, punctuation |
| national phone number (030 1234567, (212) 555-0123) | digits after a leading zero, all of a 3-3-4 group | the zero, punctuation |
| IPv4 address | among all addresses | dots |
| e-mail address | letters and digits before the @ | punctuation, case, domain |
| date (2024-02-29, 29.02.2024, 02/29/2024) | the day within blocks of 65,536 days | notation |

A phone number gets the same digits with and without its country code, however it is spaced.

Edge cases: a null text stays null, and a text without personal data is
returned unchanged, byte for byte. Repeated values in one text are all replaced.
A permutation may map a rare value to itself, as any permutation may.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsight.llm.tables import read_table
from spendsight.llm.text import let

ROUNDS = 8
KEY_SETTING = "spark.spendsight.pseudonymKey"

_EDGE, _END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    # groups after the bank's have a digit each, so capitalised words that follow stay outside
    "iban": _EDGE + r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}"
                    r"(?: (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?)" + _END,
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}" + _END,
    "date": _EDGE + r"(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})" + _END,
    "address": r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?![\p{L}\p{N}]|\.\d)",
    "social": _EDGE + r"\d{3}-\d{2}-\d{4}" + _END,
    "card": _EDGE + r"(?:\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})|\d{13,19})" + _END,
    # nine to twelve digits from a leading zero on, or ten digits as 3-3-4
    "national": r"(?<![\p{L}\p{N}.,+])(?:0(?=(?:[ /-]?\d){8,11}(?![ /-]?\d))\d{1,4}[ /-]\d{2,8}(?:[ -]\d{2,8}){0,3}"
                r"|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4})(?![ .-]?\d)" + _END,
}
DATE_NOTATIONS = {r"^\d{4}-": "yyyy-MM-dd", r"^\d{2}\.": "dd.MM.yyyy", r"^\d{2}/": "MM/dd/yyyy"}
# Calling codes of countries and areas: those of one and two digits; all others have three.
COUNTRY_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _any_of(patterns: dict[str, str]) -> str:
    """One pattern for all kinds; the back reference of cards becomes a named one."""
    named = patterns["card"].replace("([ -])", "(?<gap>[ -])").replace(r"\1", r"\k<gap>")
    return "|".join(f"(?:{p})" for p in {**patterns, "card": named}.values())


def _noise(key: str, *parts: Column) -> Column:
    """32 keyed bits as a non-negative number, a function of ``parts`` alone."""
    said = F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts))
    return F.conv(F.substring(F.sha2(said, 256), 1, 8), 16, 10).cast("long")


def permute_pair(value: Column, left: int, right: int, key: str) -> Column:
    """Permute ``value`` in 0 .. left * right - 1.

    The value is a pair of digits of the bases ``left`` and ``right``; each
    round adds a keyed function of one to the other. The ranges fit exactly, so
    no result has to be rejected.
    """
    pair = F.struct(F.floor(value / right).cast("long").alias("a"), F.pmod(value, F.lit(right)).cast("long").alias("b"))

    def two_rounds(r: int, pair: Column) -> Column:
        return let(pair, lambda p: let(
            F.pmod(p["a"] + _noise(key, F.lit(r), p["b"]), F.lit(left)),
            lambda a: F.struct(a.alias("a"), F.pmod(
                p["b"] + _noise(key, F.lit(r + 1), a), F.lit(right)).alias("b"))))

    for r in range(0, ROUNDS, 2):
        pair = two_rounds(r, pair)
    return let(pair, lambda p: p["a"] * right + p["b"])


def permute_text(value: Column, key: str) -> Column:
    """Permute letters and digits of ``value``, each within its class and case.

    The halves take turns: each character is moved along its alphabet by a keyed
    function of the other half and its place. Upper and lower case are moved
    alike, so spellings of one address stay linked.
    """
    def moved(part: Column, other: Column, r: int) -> Column:
        def move(c: Column, i: Column) -> Column:
            step = _noise(key, F.lit(r), i, F.lower(other))
            out = c
            for alphabet in (DIGITS, LOWER, UPPER):
                place = F.instr(F.lit(alphabet), c)
                out = F.when(place > 0, F.substring(
                    F.lit(alphabet), (F.pmod(place - 1 + step, F.lit(len(alphabet))) + 1).cast("int"), F.lit(1))
                ).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(part, ""), move), "")

    half = F.floor(F.length(value) / 2).cast("int")
    pair = F.struct(F.substring(value, F.lit(1), half).alias("a"),
                    F.substring(value, half + 1, F.length(value)).alias("b"))

    def two_rounds(r: int, pair: Column) -> Column:
        return let(pair, lambda p: let(
            moved(p["a"], p["b"], r), lambda a: F.struct(a.alias("a"), moved(p["b"], a, r + 1).alias("b"))))

    for r in range(0, ROUNDS, 2):
        pair = two_rounds(r, pair)
    return let(pair, lambda p: F.concat(p["a"], p["b"]))


def _luhn_sum(digits: Column) -> Column:
    """Sum with every second digit doubled, the last digit counted once."""
    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda d, i: let(
            d.cast("int") * (1 + i % 2), lambda x: F.when(x > 9, x - 9).otherwise(x))),
        F.lit(0), lambda a, x: a + x)


def _mod_97(account: Column) -> Column:
    """Remainder that an IBAN with its first four characters moved to the end has by 97."""
    def step(rest: Column, c: Column) -> Column:
        letter = F.instr(F.lit(UPPER), c)
        return F.when(letter > 0, (rest * 100 + letter + 9) % 97).otherwise((rest * 10 + F.try_to_number(c, F.lit("9")).cast("int")) % 97)

    return F.aggregate(F.split(account, ""), F.lit(0), step)


def _refill(shape: Column, digits: Column, places: str = "[0-9]") -> Column:
    """``shape`` with its digits, or other ``places``, replaced in order by ``digits``."""
    start = F.struct(F.lit("").alias("said"), F.lit(1).alias("next"))
    step = lambda a, c: F.when(c.rlike(places), F.struct(
        F.concat(a["said"], F.substring(digits, a["next"], F.lit(1))).alias("said"), (a["next"] + 1).alias("next"))
    ).otherwise(F.struct(F.concat(a["said"], c).alias("said"), a["next"].alias("next")))
    return F.aggregate(F.split(shape, ""), start, step, lambda a: a["said"])


def _card(v: Column, key: str) -> Column:
    def changed(digits: Column) -> Column:
        body = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key + ":card")
        full = let(body, lambda b: F.concat(b, ((10 - _luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
        return F.when(_luhn_sum(digits) % 10 == 0, _refill(v, full))

    return let(F.translate(v, " -", ""), changed)


def _iban(v: Column, key: str) -> Column:
    def changed(account: Column) -> Column:
        country, body = F.substring(account, 1, 2), F.substring(account, F.lit(5), F.length(account))

        def checked(new: Column) -> Column:
            check = 98 - _mod_97(F.concat(new, country, F.lit("00")))
            return _refill(v, F.concat(country, F.lpad(check.cast("string"), 2, "0"), new), "[A-Z0-9]")

        valid = _mod_97(F.concat(body, F.substring(account, 1, 4))) == 1
        return F.when(valid, let(permute_text(body, key + ":iban"), checked))

    return let(F.translate(v, " ", ""), changed)


def _social(v: Column, key: str) -> Column:
    area, group, serial = (F.substring(v, a, n).cast("int") for a, n in ((1, 3), (5, 2), (8, 4)))
    valid = (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)
    place = area - F.when(area > 666, 2).otherwise(1)
    number = (place * 99 + group - 1).cast("long") * 9999 + serial - 1
    new = permute_pair(number, 898, 99 * 9999, key + ":social")

    def said(n: Column) -> Column:
        a = F.floor(n / (99 * 9999)) + 1
        return F.format_string("%03d-%02d-%04d", F.when(a >= 666, a + 1).otherwise(a),
                               F.floor(n / 9999) % 99 + 1, n % 9999 + 1)

    return F.when(valid, let(new, said))


def _address(v: Column, key: str) -> Column:
    parts = F.transform(F.split(v, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p)
    new = permute_pair(number, 65536, 65536, key + ":address")
    said = lambda n: F.concat_ws(".", *(F.shiftright(n, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)))
    return F.when(~F.exists(parts, lambda p: p > 255), let(new, said))


def _date(v: Column, key: str) -> Column:
    out = F.lit(None).cast("string")
    for start, notation in DATE_NOTATIONS.items():
        days = F.datediff(F.try_to_timestamp(v, F.lit(notation)).cast("date"), F.lit("1900-01-01").cast("date"))
        new = let(days.cast("long"), lambda d: d - F.pmod(d, F.lit(65536)) + permute_pair(
            F.pmod(d, F.lit(65536)), 256, 256, key + ":date"))
        out = F.when(v.rlike(start), F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), new.cast("int")), notation)).otherwise(out)
    return out


def _phone(v: Column, key: str, stays: str = COUNTRY_CODE) -> Column:
    code = F.regexp_extract(v, stays, 0)
    rest = F.substring(v, F.length(code) + 1, F.length(v))
    digits = F.regexp_replace(rest, r"[^0-9]", "")
    return F.when(F.length(digits) >= 7, F.concat(code, _refill(rest, permute_text(digits, key + ":phone"))))


def _national(v: Column, key: str) -> Column:
    return _phone(v, key, r"^0(?!\d{2}[.-]\d{3}[ .-]\d{4}$)")


def _email(v: Column, key: str) -> Column:
    local = F.substring_index(v, "@", 1)
    return F.concat(permute_text(local, key + ":email"), F.substring(v, F.length(local) + 1, F.length(v)))


KINDS = {"email": _email, "iban": _iban, "phone": _phone, "date": _date, "address": _address,
         "social": _social, "card": _card, "national": _national}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, or the value itself if it isn't valid."""
    out = F.lit(None).cast("string")
    for kind, change in reversed(KINDS.items()):
        out = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), change(value, key)).otherwise(out)
    return F.coalesce(out, value)


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``column`` replaced; nothing is shuffled."""
    text, pattern = F.col(f"`{column}`"), F.lit(_any_of(PATTERNS))
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda v: pseudonym(v, key))
    gaps = F.split(text, _any_of(PATTERNS), -1)
    joined = F.array_join(F.flatten(F.zip_with(
        gaps, found, lambda gap, value: F.array(gap, F.coalesce(value, F.lit(""))))), "")
    return docs.withColumn(column, F.when(text.rlike("[0-9@]") & text.rlike(_any_of(PATTERNS)), joined).otherwise(text))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced.

    A production run sets its secret key in ``spark.spendsight.pseudonymKey``;
    without it the pseudonyms are those of a public key.
    """
    key = spark.conf.get(KEY_SETTING, "public")
    return pseudonymize(read_table(spark, folder, "documents"), key)
