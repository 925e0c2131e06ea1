"""Personal data replaced by pseudonyms of the same form, linked by a key.

Card numbers, phone numbers, social security numbers, network addresses and
dates are checked, read as a pair of numbers, and permuted by a keyed Feistel
network over exactly the valid pairs.  Equal values therefore get equal
pseudonyms in every document, and different values different ones.  Mail
addresses and access keys get a keyed digest of the same kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import unused

ROUNDS = 8

CARD = r"(?<![0-9.+-])[0-9](?:[ -]?[0-9]){12,18}(?![0-9]|[.-][0-9])"
PHONE = r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]|[.-][0-9])"
SOCIAL = r"(?<![0-9.-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9]|[.-][0-9])"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
ADDRESS = rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9./-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9]|[./-][0-9])"
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ACCESS_KEY = (r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"
              r"|(?<=\b(?i:password|secret|token|api_key) ?[=:] ?[\"']?)[A-Za-z0-9+/_-]{8,}")

#: Everything that may hold personal data; what fails its check stays as it is.
ANY = "|".join([MAIL, ADDRESS, DATE, SOCIAL, PHONE, CARD, ACCESS_KEY])

#: Card numbers in their usual groups, at each place where one may begin: other numbers can stand right beside them.
GROUPED = [rf"(?<![0-9.+])(?<![^0-9]-)(?<!^-)(?=((?!0|19|20){groups})(?![0-9]|\.[0-9]))" for groups in (
    r"[0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{3}",
    r"(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{13,19})")]

#: ``ANY`` for a text with the valid cards CARDS, which no phone or freely spaced number may run into.
BESIDE_CARDS = "|".join([
    r"(?<![0-9.+])(?:CARDS)(?![0-9]|\.[0-9])", MAIL, ADDRESS, DATE, SOCIAL,
    PHONE.replace("[0-9]{4}(?!", "(?!(?:CARDS)(?![0-9]))[0-9]{4}(?!"),
    CARD.replace("[ -]?[0-9]", "[ -]?(?!(?<![0-9])(?:CARDS)(?![0-9]))[0-9]"), ACCESS_KEY])

#: Dates are permuted among the 73,049 days of these two centuries, 17 times 4,297.
FIRST_DAY, DAY_SIDES = "1900-01-01", (17, 4297)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def permuted(key: str, kind: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """A keyed permutation of the pairs (0..left_size-1, 0..right_size-1), as a struct l, r.

    Each round adds a keyed digest of the one side to the other, modulo its size.
    """
    def one_round(pair: Column, i: Column) -> Column:
        on_left = i % 2 == 1
        other = F.when(on_left, pair["r"]).otherwise(pair["l"])
        drawn = F.conv(F.substring(_digest(key, F.lit(kind), left_size, right_size, i, other), 1, 15), 16, 10).cast("long")
        return F.struct(F.when(on_left, (pair["l"] + drawn % left_size) % left_size).otherwise(pair["l"]).alias("l"),
                        F.when(on_left, pair["r"]).otherwise((pair["r"] + drawn % right_size) % right_size).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _digits(key: str, kind: str, digits: Column) -> Column:
    """A text of 2 to 36 digits, permuted among all texts of its length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    ten = F.lit(10).cast("decimal(38,0)")
    sides = [F.pow(ten, half).cast("long"), F.pow(ten, n - half).cast("long")]
    pair = permuted(key, kind, F.substring(digits, F.lit(1), half).cast("long"),
                    F.substring(digits, half + 1, n).cast("long"), *sides)
    return _let(pair, lambda p: F.concat(_padded(p["l"], half), _padded(p["r"], n - half)))


def _in_form(value: Column, digits: Column) -> Column:
    """The value with its digits replaced in order; all other characters stay."""
    signs = F.split(value, "")
    return F.array_join(F.transform(signs, lambda c, i: F.when(
        c.between("0", "9"), F.substring(digits, F.length(F.regexp_replace(
            F.substring(value, F.lit(1), i + 1), "[^0-9]", "")), F.lit(1))).otherwise(c)), "")


def _card(key: str, value: Column) -> Column:
    def checked(body: Column) -> Column:
        return F.concat(body, F.element_at(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: c.cast("string")),
                                                    lambda c: F.call_function("luhn_check", F.concat(body, c))), 1))

    digits = F.regexp_replace(value, "[^0-9]", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    return F.when(F.call_function("luhn_check", digits), _in_form(value, _let(_digits(key, "card", body), checked))).otherwise(value)


def _patterns(text: Column) -> Column:
    """What to look for in a text: ``ANY``, after the valid cards in usual groups if it has some."""
    grouped = F.concat(*[F.regexp_extract_all(text, F.lit(p), F.lit(1)) for p in GROUPED])
    cards = F.array_distinct(F.filter(grouped, lambda c: F.call_function("luhn_check", F.regexp_replace(c, "[^0-9]", ""))))
    return _let(F.array_join(cards, "|"), lambda c: F.when(c == "", F.lit(ANY)).otherwise(
        F.replace(F.lit(BESIDE_CARDS), F.lit("CARDS"), c)))


def _phone(key: str, value: Column) -> Column:
    """The last ten digits change; a country code stays."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    country = F.length(digits) - 10
    return _in_form(value, F.concat(F.substring(digits, F.lit(1), country),
                                    _digits(key, "phone", F.substring(digits, country + 1, F.lit(10)))))


def _social(key: str, value: Column) -> Column:
    area, group, serial = (F.split_part(value, F.lit("-"), F.lit(i)).cast("long") for i in (1, 2, 3))
    place = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1  # areas 000, 666 and 900 on are never given
    pair = permuted(key, "social", place, serial - 1, F.lit(898 * 99), F.lit(9999))

    def written(p: Column) -> Column:
        area = F.floor(p["l"] / 99) + 1
        return F.concat_ws("-", _padded(area + F.when(area >= 666, 1).otherwise(0), 3), _padded(p["l"] % 99 + 1, 2),
                           _padded(p["r"] + 1, 4))

    return _let(pair, written)


def _address(key: str, value: Column) -> Column:
    a, b, c, d = (F.split_part(value, F.lit("."), F.lit(i)).cast("long") for i in (1, 2, 3, 4))
    pair = permuted(key, "address", a * 256 + b, c * 256 + d, F.lit(65536), F.lit(65536))
    return _let(pair, lambda p: F.concat_ws(".", *[x.cast("long").cast("string") for s in ("l", "r")
                                                   for x in (F.floor(p[s] / 256), p[s] % 256)]))


def _date(key: str, value: Column) -> Column:
    """Days that no calendar has, such as 30 February, stay."""
    left, right = DAY_SIDES
    first = F.lit(FIRST_DAY).cast("date")
    day = F.date_diff(value.try_cast("date"), first)
    pair = permuted(key, "date", F.floor(day / right), day % right, F.lit(left), F.lit(right))
    moved = _let(pair, lambda p: F.date_add(first, (p["l"] * right + p["r"]).cast("int")).cast("string"))
    return F.when(value.try_cast("date").isNull(), value).otherwise(moved)


def pseudonym(key: str, value: Column) -> Column:
    """What stands for one value that ``ANY`` has found."""
    digest = _digest(key, F.lower(value))
    return (F.when(F.contains(value, F.lit("@")), F.concat(F.lit("user"), F.substring(digest, 1, 12), F.lit("@example.com")))
            .when(F.rlike(value, F.lit(f"^(?:{ADDRESS})$")), _address(key, value))
            .when(F.rlike(value, F.lit(f"^(?:{DATE})$")), _date(key, value))
            .when(F.rlike(value, F.lit(f"^(?:{SOCIAL})$")), _social(key, value))
            .when(F.rlike(value, F.lit(f"^(?:{PHONE})$")), _phone(key, value))
            .when(F.rlike(value, F.lit(f"^(?:{CARD})$")), _card(key, value))
            .when(F.startswith(value, F.lit("AKIA")), F.concat(F.lit("AKIA"), F.upper(F.substring(digest, 1, 16))))
            .otherwise(F.substring(F.repeat(digest, F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value))))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """Documents with personal data in the text replaced; all other text stays as it is.

    ``key`` is the secret that links equal values; another key gives other
    pseudonyms.  ``count_col`` names a new column with the number of replaced
    values.  Null texts stay null, with count 0; repeated rows stay and get equal
    pseudonyms, an empty table stays empty, and all other columns are kept.
    """
    text = F.col(text_col)
    touched = F.rlike(text, F.lit("[0-9@=:]")) & F.rlike(text, F.lit("|".join([ANY, *GROUPED])))
    pattern, changed = unused(docs, "pattern"), unused(docs, "changed")
    docs = docs.withColumn(pattern, F.when(touched, _patterns(text)))
    found = F.regexp_extract_all(text, F.col(pattern), F.lit(0))
    replaced = F.transform(found, lambda v: pseudonym(key, v))
    between = F.split(text, F.col(pattern), -1)
    rebuilt = F.array_join(F.flatten(F.zip_with(between, replaced, lambda gap, new: F.array(gap, F.coalesce(new, F.lit(""))))), "")
    out = docs.withColumn(changed, F.when(F.col(pattern).isNotNull(), F.struct(
        rebuilt.alias("text"), F.size(F.filter(F.arrays_zip(found.alias("old"), replaced.alias("new")),
                                               lambda p: p["old"] != p["new"])).alias("n"))))
    out = out.withColumn(text_col, F.coalesce(f"{changed}.text", text))
    if count_col:
        out = out.withColumn(count_col, F.coalesce(f"{changed}.n", F.lit(0)))
    return out.drop(changed, pattern)
