"""Format-preserving pseudonyms for personal data, in built-in Spark functions only.

E-mail addresses, payment card numbers, phone numbers, IPv4 addresses, dates and
credentials are found in the text and replaced by keyed permutations of
themselves. A Feistel network permutes each kind within its format: digits stay
digits and letters stay letters, card numbers stay valid, IP addresses and dates
stay in range. The same value gets the same pseudonym in every document, two
values never share one, and without the key none can be traced back. Spelling
doesn't count: spaces, hyphens and capitals are set aside first and put back.

Numbers count only if they are valid: card numbers by their check digit, dates
by the calendar, IP parts by their range. Others are left as they stand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.llm.text import documents_table

ROUNDS = 8
# Used where the caller gives no key, so that results can be compared between runs.
OPEN_KEY = "pseudonyms"

EMAIL = r"(?<![\w.+%-])[A-Za-z0-9][\w.+%-]{0,63}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
DATE = r"(?<![\w.-])\d{4}-\d{2}-\d{2}(?![\w-])"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"
PHONE = r"(?<![\w.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?![\w-])"
INTERNATIONAL = r"(?<![\w.-])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?![\w-])"
ACCESS_KEY = r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
SECRET = r"""(?<=(?i:token|secret|password|api_key)(?: ?[=:] ?| ?[=:] ?"))[A-Za-z0-9/+_-]{12,}"""
ANY = "|".join([EMAIL, DATE, IP, PHONE, CARD, INTERNATIONAL, ACCESS_KEY, SECRET])

# Days of the 400 years from 1800 on, after which the calendar repeats: 189 * 773.
FIRST_DAY, DAYS_A, DAYS_B = "1800-01-01", 189, 773


def _whole(text: Column, pattern: str) -> Column:
    """``text`` has the form ``pattern``, whatever stands around it."""
    return text.rlike(f"^(?:{pattern})$")


def _keyed(key: str, kind: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), half.cast("string")), 256)


def _number(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted_number(value: Column, a: int, b: int, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to a * b - 1."""

    def step(halves: Column, turn: Column) -> Column:
        x, y = halves["x"], halves["y"]
        left = F.struct(((x + _number(_keyed(key, kind, turn, y))) % a).alias("x"), y.alias("y"))
        right = F.struct(x.alias("x"), ((y + _number(_keyed(key, kind, turn, x))) % b).alias("y"))
        return F.when(turn % 2 == 0, left).otherwise(right)

    start = F.struct(F.floor(value / b).cast("long").alias("x"), (value % b).cast("long").alias("y"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda h: h["x"] * b + h["y"])


def _turned(half: Column, digest: Column) -> Column:
    """Each digit and letter of ``half`` moved on in its own alphabet by a part of ``digest``."""

    def one(c: Column, i: Column) -> Column:
        by = F.conv(F.substring(digest, (i % 30) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        code, out = F.ascii(c), c
        for first, size in ((48, 10), (65, 26), (97, 26)):
            inside = (code >= first) & (code < first + size) & (F.length(c) == 1)
            out = F.when(inside, F.char((code - first + by) % size + first)).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(half, ""), one), "")


def permuted_text(text: Column, key: str, kind: str) -> Column:
    """A keyed permutation of all texts of one format: digits and letters change, all else stays."""
    cut = F.floor(F.length(text) / 2).cast("int")

    def step(halves: Column, turn: Column) -> Column:
        x, y = halves["x"], halves["y"]
        left = F.struct(_turned(x, _keyed(key, kind, turn, y)).alias("x"), y.alias("y"))
        right = F.struct(x.alias("x"), _turned(y, _keyed(key, kind, turn, x)).alias("y"))
        return F.when(turn % 2 == 0, left).otherwise(right)

    start = F.struct(F.substring(text, F.lit(1), cut).alias("x"), F.substring(text, cut + 1, F.length(text)).alias("y"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda h: F.concat(h["x"], h["y"]))


def check_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits; a valid card number's is a multiple of ten."""

    def add(total: Column, d: Column, i: Column) -> Column:
        return total + F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.struct(c.cast("int").alias("d"), i.alias("i")))
    return F.aggregate(each, F.lit(0), lambda total, x: add(total, x["d"], x["i"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spelled(digits: Column, old: Column) -> Column:
    """``digits`` with the separators of ``old``, a text with as many digits."""

    def one(new: Column, c: Column, i: Column) -> Column:
        nth = F.length(_digits(F.substring(old, F.lit(1), i + 1)))
        return F.when(c.between("0", "9"), F.substring(new, nth, F.lit(1))).otherwise(c)

    return _once(digits, lambda new: F.array_join(F.transform(F.split(old, ""), lambda c, i: one(new, c, i)), ""))


def _card(text: Column, key: str) -> Column:
    """All digits but the last are permuted, and the last makes the number valid again."""

    def valid(body: Column) -> Column:
        return F.concat(body, ((10 - check_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string"))

    bare = _digits(text)
    return _spelled(_once(permuted_text(F.substring(bare, F.lit(1), F.length(bare) - 1), key, "card"), valid), text)


def _phone(text: Column, key: str) -> Column:
    """The last ten digits are permuted, so a number is the same with and without its country; the first after a plus stays."""
    bare = _digits(text)
    stay = F.greatest(F.length(bare) - 10, text.startswith("+").cast("int"))
    new = permuted_text(F.substring(bare, stay + 1, F.length(bare)), key, "phone")
    return _spelled(F.concat(F.substring(bare, F.lit(1), stay), new), text)


def _mail_name(text: Column, key: str) -> Column:
    """Letters and digits are permuted in lower case, and capitals put back where they were."""

    def capitals(new: Column) -> Column:
        each = F.transform(F.split(text, ""), lambda c, i: F.when(c.between("A", "Z"), F.upper(F.substring(new, i + 1, F.lit(1)))).otherwise(F.substring(new, i + 1, F.lit(1))))
        return F.array_join(each, "")

    return _once(permuted_text(F.lower(text), key, "email"), capitals)


def _address(text: Column, key: str) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda p: p.cast("long"))
    whole = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    new = permuted_number(whole, 1 << 16, 1 << 16, key, "ip")
    return _once(new, lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(255) for s in (24, 16, 8, 0)]))


def _date(text: Column, key: str) -> Column:
    since = F.datediff(F.try_to_date(text, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date")).cast("long")
    return F.date_add(F.lit(FIRST_DAY).cast("date"), permuted_number(since, DAYS_A, DAYS_B, key, "date").cast("int")).cast("string")


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one matched value, or the value itself if it isn't valid."""
    in_range = ~F.exists(F.split(found, r"\."), lambda p: p.cast("int") > 255)
    day = F.try_to_date(found, "yyyy-MM-dd")
    at = F.instr(found, "@")
    name = F.concat(_mail_name(F.substring(found, F.lit(1), at - 1), key), F.substring(found, at, F.length(found)))
    phone = _whole(found, PHONE) | _whole(found, INTERNATIONAL)
    return (
        F.when(at > 1, name)
        .when(_whole(found, DATE), F.when(day.between("1800-01-01", "2199-12-31"), _date(found, key)).otherwise(found))
        .when(_whole(found, IP), F.when(in_range, _address(found, key)).otherwise(found))
        .when(phone, _phone(found, key))
        .when(
            _whole(found, CARD),
            F.when(check_sum(_digits(found)) % 10 == 0, _card(found, key)).otherwise(found),
        )
        .when(found.startswith("AKIA"), F.concat(F.lit("AKIA"), permuted_text(F.substring(found, 5, 16), key, "access key")))
        .otherwise(permuted_text(found, key, "secret"))
    )


def pseudonymised(docs: DataFrame, key: str = OPEN_KEY) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the number of changed values.

    All rows and all other columns stay as they are, but for an ``n_replaced``
    column, which is overwritten. A null text stays null and has none replaced.
    """
    plain = F.split(F.col("text"), ANY, -1)
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    parts = docs.withColumn("n_replaced", F.when(F.col("text").rlike("[0-9@=:]"), F.struct(plain.alias("plain"), found.alias("found"))))
    new = F.transform("n_replaced.found", lambda x: F.struct(x.alias("old"), pseudonym(x, key).alias("new")))
    parts = parts.withColumn("n_replaced", F.struct(F.col("n_replaced.plain").alias("plain"), new.alias("found")))
    joined = F.array_join(F.zip_with("n_replaced.plain", F.col("n_replaced.found"), lambda p, x: F.concat(p, F.coalesce(x["new"], F.lit("")))), "")
    changed = F.size(F.filter("n_replaced.found", lambda x: x["old"] != x["new"]))
    text = F.when(F.size("n_replaced.found") > 0, joined).otherwise(F.col("text"))
    return parts.withColumns({"text": text, "n_replaced": F.greatest(F.coalesce(changed, F.lit(0)), F.lit(0))})


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table's ids and texts with personal data replaced by pseudonyms."""
    return pseudonymised(documents_table(spark, root))
