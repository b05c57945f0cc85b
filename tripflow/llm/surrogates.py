"""Replacing personal data in texts by made-up data of the same kind."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import materialise

# A domain has at most 127 parts; without that bound, long runs of dots would exhaust the matcher's stack.
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.){1,126}[A-Za-z]{2,}"
SECRET = r"""(?i:\b(?:password|passwd|pwd|token|secret|api[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?)[\w+/.~-]{8,}+"""
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
IBAN = r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
# Payment cards start with 2 to 6; `is_personal` also tests the check digit.
CARD = r"(?<![\d.+-])[2-6]\d{3}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?!\d)"
NUMBER = r"(?<![\d.-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"[0-3]\d(?:[ ./-][0-3]\d[ ./-](?:19|20)\d\d(?!\d)|[./-][0-3]\d[./-]\d\d )"
# A digit, or the first digit of a further group of two or more.
NEXT = r"(?:\d|(?:\)[ ./-]?|[ ./-]| [/-] )(?=\d\d)\d)"
# National numbers start with 0 (00 before a country code), or with 1 or 8 before an area code and fixed groups.
NATIONAL = (
    r"(?=[(018])(?<![\w/+=-])(?<!\d[.,:])"
    rf"(?:(?!{DATE}|0123456789)\(?(?:00[1-9]{NEXT}{{8,12}}|0[1-9]{NEXT}{{7,10}})(?![\da-f])"
    r"|[18](?:[ .-]?\(\d{3}\) ?|[ .-]\d{3}[ .-])\d{3}(?:[ .-]\d{4}|[ -]\d\d[ -]\d\d)(?![\d-]))"
)
PHONE = (
    rf"{NATIONAL}|"
    r"\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,5}(?!\d)|(?<![\d(.-])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
    r"|(?<![\d.-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\d-])"
)
# What stays of a phone number: country code, or trunk prefix and the digit after it.
DIALLED = r"^(?:(?:\+|00)\d{1,3}(?=\D)|\(?00?[1-9]|[18](?=\D))?"
# Titles that tell a person's gender in English, German, French, Spanish and Russian.
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Господин"
PERSON = rf"\b(?:{FEMALE_TITLES}|{MALE_TITLES}|Dr|Prof)\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?"
KINDS = {
    "email": EMAIL, "secret": SECRET, "ip": IP, "iban": IBAN,
    "card": CARD, "number": NUMBER, "phone": PHONE, "person": PERSON,
}
PERSONAL = "|".join(f"(?:{pattern})" for pattern in KINDS.values())

FEMALE_NAMES = "Anna Clara Elena Emma Eva Ida Julia Laura Lena Lisa Maria Mia Nina Nora Olivia Paula Rosa Sara Sofia Vera"
MALE_NAMES = "Adam Anton Bruno Daniel David Erik Felix Hugo Ivan Jonas Leo Lucas Marco Max Oscar Paul Simon Theo Victor Yann"
FEMALE_CYRILLIC = "Алла Анна Вера Дарья Елена Ирина Лидия Мария Нина Ольга"
MALE_CYRILLIC = "Антон Борис Виктор Глеб Егор Иван Лев Олег Павел Юрий"
# A character is replaced by one of the same class, so that script, case and format stay.
CLASSES = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ", "аеиоуыэюя", "бвгджзклмнпрстфхцчш", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШ",
]
# One letter for each hexadecimal digit, for names longer than the original.
LATIN, CYRILLIC = "aeioulmnrstbdgvk", "аеиоулмнрстбдгвк"
CLASS_OF = ",".join(f"{char}:{members}" for members in CLASSES for char in members)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once and use it any number of times."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digest(key: str, *parts: Column) -> Column:
    """A keyed hash of the parts, as 128 hexadecimal digits."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts, F.lit(key)), 512)


def _value(digest: Column, place: Column | int) -> Column:
    """The digest's byte for this place."""
    at = (F.lit(place) if isinstance(place, int) else place) * 2 % 126 + 1
    return F.conv(F.substr(digest, at, F.lit(2)), 16, 10).cast("int")


def _same_format(text: Column, digest: Column) -> Column:
    """Replace every letter and digit by another of its class."""
    classes = F.str_to_map(F.lit(CLASS_OF))

    def other(char: Column, place: Column, bits: Column) -> Column:
        members = F.try_element_at(classes, char)
        picked = F.substr(members, _value(bits, place) % F.length(members) + 1, F.lit(1))
        return F.coalesce(picked, char)

    return _let(
        digest,
        lambda bits: F.array_join(F.transform(F.split(text, ""), lambda char, place: other(char, place, bits)), ""),
    )


def _more(digest: Column, attempt: Column, letters: str = LATIN) -> Column:
    """Letters to append: none in the first attempts, then three more each time, so that names never run out."""
    count = F.greatest(attempt.cast("int") - 2, F.lit(0)) * 3
    return F.translate(F.substr(digest, F.lit(65), count), "0123456789abcdef", letters)


def _email(found: Column, key: str, attempt: Column) -> Column:
    """The domain depends on the domain alone, so that colleagues stay colleagues."""
    user, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    top = F.substring_index(domain, ".", -1)
    names = F.substr(domain, F.lit(1), F.length(domain) - F.length(top))
    digest = _digest(key, F.lower(found), attempt)
    return F.concat(
        _same_format(user, digest), _more(digest, attempt), F.lit("@"),
        _same_format(names, _digest(key, F.lower(domain))), top,
    )


def _secret(found: Column, key: str, attempt: Column) -> Column:
    value = F.regexp_extract(found, r"""[\w+/.~-]+$""", 0)
    name = F.substr(found, F.lit(1), F.length(found) - F.length(value))
    digest = _digest(key, value, attempt)
    hexadecimal = F.substr(F.repeat(digest, 8), F.lit(1), F.length(value))
    plain = value.rlike("^[0-9a-f]+$") & (F.length(value) <= 1024)
    return F.concat(name, F.when(plain, hexadecimal).otherwise(_same_format(value, digest)))


def _ip(found: Column, key: str, attempt: Column) -> Column:
    digest = _digest(key, found, attempt)
    return F.concat_ws(".", *[(_value(digest, place) % 254 + 1).cast("string") for place in range(4)])


def _check_sum(body: Column) -> Column:
    """The sum of a card number's digits before the check digit; from the right, every second one is doubled."""
    digits = F.transform(F.split(F.reverse(body), ""), lambda digit: F.coalesce(digit.try_cast("int"), F.lit(0)))
    added = F.transform(
        digits,
        lambda digit, place: F.when(place % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2),
    )
    return F.aggregate(added, F.lit(0), lambda so_far, digit: so_far + digit)


def is_personal(found: Column) -> Column:
    """Whether a match is personal data: other numbers look like cards, but their check digit rarely fits."""
    digits = F.regexp_replace(found, r"\D", "")
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    fits = (_check_sum(body) + F.substr(digits, F.length(digits)).cast("int")) % 10 == 0
    return F.when(found.rlike(f"^{CARD}$"), fits).otherwise(F.lit(True))


def _card(found: Column, key: str, attempt: Column) -> Column:
    """Keeps the first digit and the gaps, and ends in the check digit that makes the number valid."""

    def checked(body: Column) -> Column:
        return F.concat(body, ((10 - _check_sum(body) % 10) % 10).cast("string"))

    def spaced(full: Column) -> Column:
        """Put the original's gaps back."""
        before = lambda place: F.length(F.regexp_replace(F.substr(found, F.lit(1), place + 1), r"\D", ""))
        chars = F.transform(
            F.split(found, ""),
            lambda char, place: F.when(char.rlike(r"\d"), F.substr(full, before(place), F.lit(1))).otherwise(char),
        )
        return F.array_join(chars, "")

    digits = F.regexp_replace(found, r"\D", "")
    made = _same_format(F.substr(digits, F.lit(2), F.length(digits) - 2), _digest(key, digits, attempt))
    return _let(_let(F.concat(F.substr(digits, F.lit(1), F.lit(1)), made), checked), spaced)


def _after(found: Column, kept: str, key: str, attempt: Column) -> Column:
    """Keeps what matches `kept` at the start, such as a country code."""
    start = F.regexp_extract(found, kept, 0)
    rest = F.substr(found, F.length(start) + 1, F.length(found))
    return F.concat(start, _same_format(rest, _digest(key, F.regexp_replace(found, r"[ ./()-]", ""), attempt)))


def _person(found: Column, key: str, attempt: Column) -> Column:
    """Keeps the title; the given name fits its gender and script, and a surname is always replaced alike.

    Listed given names are few, so later attempts lengthen them; a surname that stands alone is lengthened itself.
    """
    words = F.split(found, " ")
    title, last = F.element_at(words, 1), F.element_at(words, -1)
    given = F.when(F.size(words) > 2, F.element_at(words, 2))
    cyrillic = last.rlike(r"\p{IsCyrillic}")
    female = title.rlike(f"^(?:{FEMALE_TITLES})") | (~title.rlike(f"^(?:{MALE_TITLES})") & given.rlike("[aаeя]$"))
    digest = _digest(key, F.coalesce(given, last), attempt)
    pick = _value(digest, 0)
    more = F.when(cyrillic, _more(digest, attempt, CYRILLIC)).otherwise(_more(digest, attempt))

    def listed(names: str) -> Column:
        return F.element_at(F.split(F.lit(names), " "), pick % len(names.split()) + 1)

    name = (
        F.when(given.isNull(), None)
        .when(cyrillic & female, listed(FEMALE_CYRILLIC))
        .when(cyrillic, listed(MALE_CYRILLIC))
        .when(female, listed(FEMALE_NAMES))
        .otherwise(listed(MALE_NAMES))
    )
    alone = F.when(given.isNull(), attempt).otherwise(F.lit("0"))
    surname = _same_format(last, _digest(key, last, alone))
    return F.when(given.isNull(), F.concat(title, F.lit(" "), surname, more)).otherwise(
        F.concat(title, F.lit(" "), name, more, F.lit(" "), surname)
    )


def surrogate(found: Column, key: str, attempt: Column) -> Column:
    """What replaces a piece of personal data; the same for the same data, key and attempt."""
    whole = {kind: found.rlike(f"^(?:{pattern})$") for kind, pattern in KINDS.items()}
    return (
        F.when(F.contains(found, F.lit("@")) & whole["email"], _email(found, key, attempt))
        .when(whole["secret"], _secret(found, key, attempt))
        .when(found.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), _ip(found, key, attempt))
        .when(found.rlike(r"^[A-Z]{2}\d{2}"), _after(found, "^[A-Z]{2}", key, attempt))
        .when(found.rlike(f"^{NUMBER}$"), _after(found, "^", key, attempt))
        .when(found.rlike(f"^{CARD}$"), _card(found, key, attempt))
        .when(found.rlike(r"^[+(\d]"), _after(found, DIALLED, key, attempt))
        .otherwise(_person(found, key, attempt))
    )


def _filled(pieces: Column, fills: Column) -> Column:
    """Join pieces of text with what belongs between them."""
    return F.array_join(F.zip_with(pieces, fills, lambda piece, fill: F.concat(piece, F.coalesce(fill, F.lit("")))), "")


def _names(entries: Column) -> Column:
    """For the persons among (found, made): surnames, and names without their title, to what replaces them."""
    persons = F.filter(entries, lambda one: one["found"].rlike(f"^(?:{PERSON})$"))

    def pair(cut: Callable[[Column], Column]) -> Callable[[Column], Column]:
        return lambda one: F.struct(cut(one["found"]).alias("name"), cut(one["made"]).alias("made"))

    untitled = F.transform(persons, pair(lambda text: F.regexp_replace(text, "^[^ ]+ ", "")))
    surnames = F.transform(persons, pair(lambda text: F.substring_index(text, " ", -1)))
    return _let(F.concat(untitled, F.array_sort(surnames)), lambda pairs: F.map_from_entries(F.filter(
        pairs, lambda one, place: F.array_position(F.transform(pairs, lambda other: other["name"]), one["name"]) == place + 1
    )))


def _with_names(text: Column, names: Column, pattern: Column) -> Column:
    """Replace names that stand alone in a piece of text."""
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda name: names[name])
    return _filled(F.split(text, pattern, -1), found)


def replace_personal(rows: DataFrame, key: str, secret: str, text: str = "text", attempts: int = 20) -> DataFrame:
    """Replace e-mail and IP addresses, phone, card, account and identity numbers, passwords, tokens and titled names.

    Each is replaced by made-up data of the same kind and format, derived from it by a hash keyed with `secret`: the
    same data is replaced alike in all texts, so references stay intact. A person named with a title is also replaced
    where the same text gives the surname, or the full name, alone. Different data stay
    different: replacements that coincide with each other or with data in the texts are found over all rows,
    and all but one are drawn again, up to `attempts` times. `n_replaced` (added, replacing a column of this name)
    counts replacements, later mentions of persons aside. NULL and empty texts stay as they are. Keys may be NULL or
    repeated; rows are told apart by key and text.
    """
    if not secret:
        raise ValueError("replacements need a secret key")
    kept = rows.drop("n_replaced")
    body = F.col(f"`{text}`")
    owner = F.md5(F.concat_ws("\x1f", F.col(f"`{key}`").cast("string"), body))
    matches = F.regexp_extract_all(body, F.lit(PERSONAL), F.lit(0))
    found = materialise(
        kept.select(owner.alias("owner"), F.explode(F.array_distinct(matches)).alias("found"))
        .filter(is_personal(F.col("found"))).distinct()
    )
    made = _distinct_surrogates(found.select("found").distinct(), secret, attempts)
    entries = F.array_sort(F.collect_list(F.struct("found", "made")))
    names = F.col("names")
    listed = F.array_join(F.reverse(F.array_sort(F.map_keys(names), lambda a, b: F.length(a) - F.length(b))), "|")
    by_row = (
        found.join(made, "found")
        .groupBy("owner")
        .agg(F.map_from_entries(entries).alias("replacements"), _names(entries).alias("names"))
        .withColumn("pattern", F.when(F.size(names) > 0, F.concat(F.lit(r"(?<![\p{L}-])(?:"), listed, F.lit(r")(?![\p{L}-])"))))
    )
    # The rows travel whole, so that no column of theirs can clash with these.
    whole = F.struct(*[F.col(f"`{name}`") for name in kept.columns])
    body = F.col("row").getField(text)
    matches = F.regexp_extract_all(body, F.lit(PERSONAL), F.lit(0))
    mapped = (
        kept.select(whole.alias("row"), owner.alias("row_owner"))
        .join(by_row, F.col("row_owner") == F.col("owner"), "left")
        .withColumn("found", F.when(F.col("replacements").isNotNull(), matches))
        .withColumn("made", F.transform("found", lambda one: F.coalesce(F.col("replacements")[one], one)))
    )
    pieces = F.split(body, PERSONAL, -1)
    renamed = F.transform(pieces, lambda piece: _with_names(piece, names, F.col("pattern")))
    replaced = F.when(F.col("pattern").isNotNull(), _filled(renamed, F.col("made"))).otherwise(_filled(pieces, F.col("made")))
    return mapped.select(
        *[(F.when(F.size("found") > 0, replaced).otherwise(body) if name == text else F.col("row").getField(name)).alias(name)
          for name in kept.columns],
        F.coalesce(F.size(F.filter("found", lambda one: F.col("replacements")[one].isNotNull())), F.lit(0)).alias("n_replaced"),
    )


def _distinct_surrogates(found: DataFrame, secret: str, attempts: int) -> DataFrame:
    """A replacement `made` for each `found`, none of them twice or equal to real data."""
    drawn = materialise(found.withColumn("made", surrogate(F.col("found"), secret, F.lit("0"))))
    for attempt in range(1, attempts + 1):
        real = drawn.select(F.col("found").alias("made"), F.lit(None).cast("string").alias("found"))
        taken = (
            drawn.select("made", "found")
            .unionByName(real)
            .groupBy("made")
            .agg(F.count("*").alias("n"), F.min("found").alias("first"), F.max(F.col("found").isNull()).alias("real"))
            .filter("n > 1")
        )
        clashing = drawn.join(taken, "made").filter("real OR found <> first").select("found")
        again = materialise(clashing.withColumn("made", surrogate(F.col("found"), secret, F.lit(str(attempt)))))
        if again.isEmpty():
            return drawn
        drawn = materialise(drawn.join(again, "found", "left_anti").unionByName(again))
    raise ValueError(f"no distinct replacements after {attempts} attempts")
