"""Format-preserving pseudonyms for personal data and secrets, by keyed Feistel networks.

A value is cut in two; in each of eight rounds one half is shifted by a keyed hash of
the other. So a key turns each value into exactly one other of the same format, equal
values stay equal across documents, and the key's holder can undo it. Card numbers keep
a valid check digit, dates stay dates, and addresses and numbers stay well-formed.
All steps are SQL functions; only texts with a match are taken apart.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.llm.sampling import table

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What is looked for, most specific first; a value is of the first kind that it fits as a whole.
KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}",
    "address": rf"(?<!(?i:version|release|chapter|section) ){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "date": r"\d{4}-\d\d-\d\d(?!-?\d)",
    "written": "(?:" + "|".join(rf"\d\d?{sign}\d\d?{sign}" for sign in ("[.]", "/", "-")) + r")(?:1[89]|2[01])\d\d(?!\d|[.]\d)",
    "social": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?!-?\d)",
    "phone": r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?!\d)",
    "card": r"\d(?:[ -]?\d){12,18}",
    "key": r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])",
    "abroad": r"\+[1-9]\d{0,2}(?:[ .-]?\(?\d{1,4}\)?){2,5}(?!\d)",
}
#: Values after a name and = or :, also in quotes, as in JSON. After a colon alone, as in prose, a plain word is none.
#: Only character classes repeat without end: a repeated group would need the stack of a thread for every turn.
_SECRET = r"""(?<=[=: "'])(?<=(?i:password|passwd|secret|token|(?:api|secret|access|private)[_-]?key)[\\"']{0,2} {0,2}[=:] {0,2}[\\"']{0,2})""" \
          r"""(?:(?<==|= |["'])|(?=[A-Za-z.-]*[0-9+/_!@#$%^*~?]|[A-Za-z]*[a-z][A-Z]))[A-Za-z0-9+/_.!@#$%^*~?-]{7,}[A-Za-z0-9+/_.-]"""
_ANY = rf"(?:(?<![A-Za-z0-9._%+-])(?:{KINDS['email']})|{_SECRET}|(?<![A-Za-z0-9.-])(?:{'|'.join(v for k, v in KINDS.items() if k not in ('email', 'card'))}))"

#: Where a card number may begin, and digits in the usual groups of cards; one of 19 digits may also be one of 16 with a number after it.
_BEFORE_CARD = r"(?<![A-Za-z0-9])(?<!\d\.)"
_CARDS = (r"\d{13,19}|" + "|".join(sign.join(rf"\d{{{n}}}" for n in sizes) for sign in " -"
                                  for sizes in ((4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 3, 3, 3))),
          "|".join(sign.join([r"\d{4}"] * 4 + [r"\d{3}"]) for sign in " -"))

#: Days from 1800-01-01 to 2199-12-31, a whole 400-year cycle: 189 * 773.
_DAYS = (189, 773)


def _hashed(key: str, *parts: str) -> str:
    """60 bits of a keyed hash, as SQL."""
    quoted = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"CAST(conv(left(sha2(concat_ws('|', '{quoted}', {', '.join(parts)}, '{quoted}'), 256), 15), 16, 10) AS BIGINT)"


def _numbers(key: str, kind: str, a: str, m: int, b: str, n: int) -> str:
    """Permute pairs of a number below ``m`` and one below ``n``: a struct of both."""
    left = f"(s.a + {_hashed(key, repr(kind), 'r', 's.b')} % {m}) % {m}"
    return f"""aggregate(sequence(1, {ROUNDS}), named_struct('a', CAST({a} AS BIGINT), 'b', CAST({b} AS BIGINT)), (s, r) ->
        transform(array(named_struct('a', {left}, 'b', s.b)), s -> named_struct('a', s.a,
            'b', (s.b + {_hashed(key, repr(kind), '-r', 's.a')} % {n}) % {n}))[0])"""


def _written_date(key: str) -> str:
    """Permute a date with the year last, day or month first.

    Both first numbers stay from 1 to 9, 10 to 12 or 13 to 31, so the pseudonym has the same order
    and as many digits, and no two dates share one. What isn't a date, as 31 June, is permuted again.
    """
    least = lambda x: f"CASE WHEN {x} < 10 THEN 1 WHEN {x} < 13 THEN 10 ELSE 13 END"
    many = lambda x: f"CASE WHEN {x} < 10 THEN 9 WHEN {x} < 13 THEN 3 ELSE 19 END"
    valid = "try_to_date(concat_ws('-', d.y, lpad(least(d.p, d.q), 2, '0'), lpad(greatest(d.p, d.q), 2, '0')), 'yyyy-MM-dd') IS NOT NULL"
    mixed = _numbers(key, "written", "d.y - 1800", 400, "(d.p - o.p) * o.n + d.q - o.q", "(o.m * o.n)")
    number = lambda k: f"CAST(split(v, '[./-]')[{k}] AS BIGINT)"
    text = "concat(lpad(d.p, o.a, '0'), o.sign, lpad(d.q, o.b, '0'), o.sign, d.y)"
    return f"""transform(array(named_struct('p', {number(0)}, 'q', {number(1)}, 'y', {number(2)})), d -> IF({valid}, transform(array(
        named_struct('p', {least('d.p')}, 'q', {least('d.q')}, 'm', {many('d.p')}, 'n', {many('d.q')}, 'sign', substr(v, -5, 1),
            'a', length(split(v, '[./-]')[0]), 'b', length(split(v, '[./-]')[1]))),
        o -> aggregate(sequence(1, 40), d, (d, k) -> IF(k > 1 AND {valid}, d, transform(array({mixed}), x -> named_struct(
            'p', x.b DIV o.n + o.p, 'q', x.b % o.n + o.q, 'y', x.a + 1800))[0]), d -> {text}))[0], v))[0]"""


def _characters(key: str, value: str, mask: str) -> str:
    """Permute a text's characters within their kinds, which ``mask`` names place by place.

    9 is any digit, 8 one from 2 to 9, a a lower-case letter, f one from a to f, A an upper-case
    one; others stay.
    """
    shift = _hashed(key, "r", "i + 1", "other")
    code = "ascii(c.`0`)"
    shifted = f"""CASE c.`1`
        WHEN '9' THEN char(48 + ({code} - 48 + {shift} % 10) % 10) WHEN '8' THEN char(50 + ({code} - 50 + {shift} % 8) % 8)
        WHEN 'f' THEN char(97 + ({code} - 97 + {shift} % 6) % 6)
        WHEN 'a' THEN char(97 + ({code} - 97 + {shift} % 26) % 26) WHEN 'A' THEN char(65 + ({code} - 65 + {shift} % 26) % 26)
        ELSE c.`0` END"""
    half = f"CAST(length({value}) DIV 2 AS INT)"
    # The halves change places in every round, so after an even number they are back. A long half is hashed
    # once a round, not once for each character of the other.
    return f"""aggregate(sequence(1, {ROUNDS}), named_struct('a', left({value}, {half}), 'b', substr({value}, {half} + 1),
            'm', left({mask}, {half}), 'n', substr({mask}, {half} + 1)), (s, r) -> named_struct('a', s.b,
            'b', IF(s.a = '', '', transform(array(IF(length(s.b) > 64, sha2(s.b, 256), s.b)), other ->
                array_join(transform(arrays_zip(split(s.a, ''), split(s.m, '')), (c, i) -> {shifted}), ''))[0]),
            'm', s.n, 'n', s.m), s -> concat(s.a, s.b))"""


def _mask(value: str) -> str:
    kinds = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return f"translate({value}, '{kinds}', '{'9' * 10 + 'a' * 26 + 'A' * 26}')"


def _luhn(digits: str) -> str:
    """Sum of digits in which every second one from the right, but for the last, counts twice."""
    return f"""aggregate(transform(split(reverse({digits}), ''), (d, i) -> IF(i % 2 = 0, CAST(d AS INT),
        CAST(d AS INT) * 2 - IF(d > '4', 9, 0))), 0, (n, d) -> n + d)"""


def _valid_card(value: str) -> str:
    return f"{_luhn(f"regexp_replace({value}, '[^0-9]', '')")} % 10 = 0"


def _sought(text: str) -> Column:
    """The pattern for a text: its card numbers with a valid check digit, then all other kinds.

    Cards are looked for from every number on, as other numbers may stand beside them. Digits in
    unusual groups count if nothing but them stands there and no usual card is among them.
    """
    usual = " , ".join(rf"regexp_extract_all({text}, r'{_BEFORE_CARD}(?=({card})(?!\d))', 1)" for card in _CARDS)
    other = rf"regexp_extract_all({text}, r'(?<![A-Za-z0-9.-]){KINDS['card']}(?![ -]?\d)', 0)"
    cards = f"""transform(array(filter(concat({usual}), v -> {_valid_card('v')})), cards -> concat(cards,
        filter({other}, v -> NOT exists(cards, card -> contains(v, card)) AND {_valid_card('v')})))[0]"""
    found = F.when(F.col(text).rlike(r"\d(?:[ -]?\d){12}"), F.expr(f"array_join(array_distinct({cards}), '|')")).otherwise("")
    return F.when(found == "", F.lit(_ANY)).otherwise(F.concat(F.lit(f"{_BEFORE_CARD}(?:"), found, F.lit(rf")(?!\d)|{_ANY}")))


def _pseudonym(key: str) -> str:
    """SQL for the pseudonym of a match ``v``; dates that aren't valid stay."""
    fits = {kind: f"v RLIKE r'^(?:{pattern})$'" for kind, pattern in KINDS.items()}
    part = lambda k, sep: f"CAST(split(v, '{sep}')[{k}] AS BIGINT)"
    number = lambda kind, a, m, b, n, out: f"transform(array({_numbers(key, kind, a, m, b, n)}), p -> {out})[0]"
    area = "(p.a DIV 99 + 1 + IF(p.a DIV 99 >= 665, 1, 0))"
    day = "datediff(try_to_date(v, 'yyyy-MM-dd'), DATE'1800-01-01')"
    card = f"transform(array({_characters(key, 'left(v, length(v) - 1)', _mask('left(v, length(v) - 1)'))}), c -> concat(c, (10 - " \
           f"{_luhn("concat(regexp_replace(c, '[^0-9]', ''), '0')")} % 10) % 10))[0]"
    phone = f"regexp_replace(regexp_replace({_mask('v')}, '(?<!9)999(?!9)', '899'), '^([+]?)9(?!9)', '$1-')"
    name = "regexp_extract(v, '^(.*)[.]', 1)"
    return f"""CASE
        WHEN {fits['email']} THEN concat({_characters(key, name, _mask(name))}, regexp_extract(v, '[.][^.]*$', 0))
        WHEN {fits['address']} THEN {number('address', f"{part(0, '[.]')} * 256 + {part(1, '[.]')}", 65536,
            f"{part(2, '[.]')} * 256 + {part(3, '[.]')}", 65536,
            "concat_ws('.', p.a DIV 256, p.a % 256, p.b DIV 256, p.b % 256)")}
        WHEN {fits['date']} THEN IF({day} BETWEEN 0 AND {_DAYS[0] * _DAYS[1] - 1}, {number('date', f'{day} DIV {_DAYS[1]}', _DAYS[0],
            f'{day} % {_DAYS[1]}', _DAYS[1], f"date_format(date_add(DATE'1800-01-01', CAST(p.a * {_DAYS[1]} + p.b AS INT)), 'yyyy-MM-dd')")}, v)
        WHEN {fits['written']} THEN {_written_date(key)}
        WHEN {fits['social']} THEN {number('social', f"({part(0, '-')} - 1 - IF({part(0, '-')} > 666, 1, 0)) * 99 + {part(1, '-')} - 1",
            898 * 99, f"{part(2, '-')} - 1", 9999,
            f"concat_ws('-', lpad({area}, 3, '0'), lpad(p.a % 99 + 1, 2, '0'), lpad(p.b + 1, 4, '0'))")}
        WHEN {fits['phone']} THEN {_characters(key, 'v', phone)}
        WHEN {fits['card']} AND {_valid_card('v')} THEN {card}
        WHEN {fits['key']} THEN concat('AKIA', {_characters(key, 'substr(v, 5)', _mask('substr(v, 5)'))})
        ELSE {_characters(key, 'v', f"IF(v RLIKE '^[0-9a-f]+$', translate({_mask('v')}, 'a', 'f'), {_mask('v')})")} END"""


def pseudonymized(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal values in ``text`` replaced, and ``n_private``, their number.

    Found are e-mail and IP addresses, phone and social security numbers, payment cards
    with a valid check digit, dates of 1800 to 2199 (ISO, or day and month before a year of
    four digits), access keys, and values of eight or more characters given after names such
    as password or token; a plain word after such a name and a colon is none. All other columns and the rest of a text stay as they are; null
    texts stay null with 0 values. Each row is treated for itself, and an existing column
    n_private is replaced.
    """
    sought = _sought("text")
    found = documents.withColumn("n_private", F.when(F.col("text").rlike("[0-9@=:]"), F.regexp_extract_all(
        "text", sought, F.lit(0))))
    changed = found.withColumn("n_private", F.expr(
        f"IF(size(n_private) > 0, transform(n_private, v -> struct(v, {_pseudonym(key)} AS new)), NULL)"))
    text = F.when(F.col("n_private").isNull(), F.col("text")).otherwise(F.array_join(F.zip_with(
        F.split("text", sought, -1), "n_private", lambda rest, value: F.concat(rest, F.coalesce(value["new"], F.lit("")))), ""))
    return (changed.withColumn("text", text)
            .withColumn("n_private", F.coalesce(F.expr("size(filter(n_private, x -> x.v <> x.new))"), F.lit(0)))
            .withColumn("n_private", F.greatest("n_private", F.lit(0))))


def session_key(spark: SparkSession) -> str:
    """The key that the session names in ``spark.repscope.pseudonyms.secret``, or else a new random one.

    With a random key, values are linked within the job and nobody can undo the pseudonyms.
    """
    return spark.conf.get("spark.repscope.pseudonyms.secret", None) or secrets.token_hex(32)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' ids, texts with pseudonyms under the session's key, and numbers of replaced values."""
    return pseudonymized(table(spark, data_dir, "documents").select("doc_id", "text"), session_key(spark))
