"""Replaces personal data and secrets with keyed surrogates of the same kind.

An entity gets the same surrogate wherever it stands, in any of its spellings,
and two entities never share one.  Surrogates keep the form of what they
replace: the punctuation of a phone number, the check digit of a card number,
the script of a name and the gender that its title tells.

Numbers, addresses and secrets are permuted with the key, so no two of them can
collide.  Names are drawn by the key; those that meet are told apart afterwards.

Everything runs as DataFrame expressions.  Only the entities and the texts that hold
some are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelake.sources.storage import cut_lineage

# Titles before a name, by the gender they tell.
TITLES = {
    "female": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|г-жа",
    "male": "Mr|Herr|Monsieur|Señor|Sr|Господин|г-н",
    "neutral": "Dr|Prof|Professor",
}

# Given names to draw from, by script and gender.
GIVEN = {
    "latin female": "Alice Bella Clara Diana Emma Flora Greta Helen Irene Julia Karin Laura",
    "latin male": "Adam Bruno Carl David Eric Felix George Henry Ivan Jonas Karl Leon",
    "latin neutral": "Alex Chris Jamie Jules Kim Mika Nicola Robin Sam Sascha Toni Andrea",
    "cyrillic female": "Анна Вера Галина Дарья Елена Зоя Ирина Лариса Мария Нина Ольга Софья",
    "cyrillic male": "Андрей Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел",
    "cyrillic neutral": "Саша Женя Валя Слава",
    "greek female": "Άννα Ελένη Ειρήνη Κατερίνα Μαρία Σοφία",
    "greek male": "Ανδρέας Γιώργος Δημήτρης Κώστας Νίκος Πέτρος",
    "greek neutral": "Άλεξ Κριστιάν Ρόμπιν Σαμ",
}
# Family names are made of syllables, a consonant and a vowel each, and an ending.
SYLLABLES = {"latin": ("bdfghklmnprstvwz", "aeiou"), "cyrillic": ("бвгдзклмнпрстфхш", "аеиоу"),
             "greek": ("βγδζθκλμνπρστφχψ", "αειου")}
ENDINGS = {"cyrillic female": "ва", "cyrillic male": "в", "greek female": "κη", "greek male": "κης"}

_NAME = r"\p{Lu}[\p{L}'’-]+(?: \p{Lu}[\p{L}'’-]+)?"
_TITLED = {kind: rf"(?:{titles})\.? (?:(?:{TITLES['neutral']})\.? )*" for kind, titles in TITLES.items()}
_PASSWORD = "password|passwd|api_?key"
_NAMED = rf"(?i:{_PASSWORD}|secret|token)[\"']?[ \t]*"
_EQUALS = r"(?:=>|:=|={1,3})[ \t]*"
_COLON = r":(?!:)[ \t]*"
_QUOTED = (r"(?:\"(?=[^\"\n]*\")(?:[^\"\\\n]|\\.)++|'(?=[^'\n]*')(?:[^'\\\n]|\\.)++)")
# up to a blank; marks that end a sentence, a bracket or a quotation stay outside
_BARE = (r"[\"']?(?:[^\s\"'<>.,;:!?)\]}]|[.,;:!?)\]}]++(?=[^\s\"'<>])|[\"'<>](?=\w))++")
# "secret: ..." and "token: ..." also occur in prose, where a plain word follows
_CODE = r"(?=[\"']?(?:[\w-]{12}|(?=\S{6})\S*\d))"
# neither a day like 20230115 nor a row of years is a phone number
_NO_DATE = (r"(?!(?:19|20)\d\d(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])(?!\d))"
            r"(?!(?:1\d|20)\d\d(?:[ .-](?:1\d|20)\d\d)+(?!\d))")
#: What is replaced, by kind; where two kinds match at a place, the first counts.
KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    **{kind: rf"\b{title}{_NAME}" for kind, title in _TITLED.items()},
    "secret": rf"(?<![A-Za-z0-9])(?:{_NAMED}(?:(?:{_EQUALS}|{_COLON}){_QUOTED}|{_EQUALS}{_BARE}"
              rf"|{_COLON}{_CODE}{_BARE})|(?i:{_PASSWORD})[\"']?[ \t]*{_COLON}{_BARE})",
    "key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    "phone": _NO_DATE + r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?![\w-])",
}
#: First characters of the kinds, which rule out most places before a kind is tried.
STARTS = {
    r"[\w.+-]": ("email",),
    "[DFHMPSГг]": ("female", "male", "neutral"),
    "[AaPpSsTt]": ("secret", "key"),
    r"[\d(+]": ("ip", "ssn", "card", "phone"),
}
# no kind begins within a word
PATTERN = r"(?<![A-Za-z0-9])(?=[\w.+(Гг-])(?:" + "|".join(
    f"(?={start})(?:{'|'.join(KINDS[k] for k in kinds)})" for start, kinds in STARTS.items()) + ")"
#: What a match may begin with and keeps: a title or the name of a secret.
LEAD = rf"^(?:{'|'.join(_TITLED.values())}|{_NAMED}(?:{_EQUALS}|{_COLON})[\"']?)"
BY_DIGITS = ("ssn", "card", "phone")
# Alphabets in which a character is moved; other marks of a secret are drawn.
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = "!#$%&*?@^~|;,()[]{}"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _kind(form: Column) -> Column:
    """The kind of a match."""
    out = F.when(F.lit(False), F.lit(""))
    for kind, pattern in KINDS.items():
        out = out.when(form.rlike(f"^(?:{pattern})$"), kind)
    return F.coalesce(out, F.lit("secret"))


def _script(name: Column) -> Column:
    return F.when(name.rlike(r"^\p{IsCyrillic}"), "cyrillic").when(
        name.rlike(r"^\p{IsGreek}"), "greek").otherwise("latin")


def _permuted(text: Column, seed: Column, marks: bool = False) -> Column:
    """``text`` with every letter and digit moved within its alphabet.

    How far depends on the key and on the characters before it, then in a second pass on
    those after it.  Either pass can be undone, so different texts stay different.  The
    first character always changes.  Hexadecimal texts of 16 characters or more stay so.  With ``marks``, all other characters but separators
    are replaced too.
    """
    def moved(c: Column, by: Column, first: Column, alphabet: str) -> Column:
        n = len(alphabet)
        step = F.when(first, 1 + F.pmod(by, F.lit(n - 1))).otherwise(F.pmod(by, F.lit(n)))
        at = F.pmod(F.position(c, F.lit(alphabet)) - 1 + step, F.lit(n)) + 1
        return F.substring(F.lit(alphabet), at.cast("int"), F.lit(1))

    def one_way(text: Column, back: bool) -> Column:
        def every(x: Column) -> Column:
            def one(c: Column, i: Column) -> Column:
                before = F.slice(x["chars"], F.greatest(i - 11, F.lit(1)), F.least(i, F.lit(12)))
                by = F.xxhash64(seed, F.lit(back), i, F.array_join(before, ""))
                first = (i == 0) & F.lit(not back)
                out = (F.when(F.lit(back) & (i == F.size(x["chars"]) - 1), c)
                       .when(c.between("0", "9"), moved(c, by, first, DIGITS))
                       .when(x["hex"] & c.between("a", "f"), moved(c, by, first, LOWER[:6]))
                       .when(x["hex"] & c.between("A", "F"), moved(c, by, first, UPPER[:6]))
                       .when(c.between("a", "z"), moved(c, by, first, LOWER))
                       .when(c.between("A", "Z"), moved(c, by, first, UPPER)))
                if marks:
                    out = (out.when(F.position(c, F.lit(MARKS)) > 0, moved(c, by, first, MARKS))
                           .when(~c.rlike(r"[\s._:/+=-]"), moved(F.lit("a"), by, first, LOWER)))
                return out.otherwise(c)
            return F.array_join(F.transform(x["chars"], one), "")
        return _let(F.struct(F.split(text, "").alias("chars"), text.rlike(
            "^(?:[0-9a-f]{16,}|[0-9A-F]{16,})$").alias("hex")), every)

    return F.reverse(one_way(F.reverse(one_way(text, False)), True))


def _check_digit(digits: Column) -> Column:
    """The last digit that makes the Luhn sum of ``digits`` a multiple of ten."""
    total = F.aggregate(F.sequence(F.lit(2), F.length(digits)), F.lit(0), lambda s, i: s + F.when(
        i % 2 == 1, F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substring(
            digits, F.length(digits) - i + 1, F.lit(1)).cast("int") + 1)))
    return F.pmod(-total, F.lit(10))


def _card(digits: Column, seed: Column) -> Column:
    """A card number of the same brand whose check digit is as right or wrong as before."""
    last = F.substring(digits, -1, 1).cast("int")
    inner = F.substring(digits, F.lit(2), F.length(digits) - 2)
    drawn = F.concat(F.substring(digits, 1, 1), _permuted(inner, seed), F.lit("0"))
    return _let(drawn, lambda d: F.concat(
        F.substring(d, F.lit(1), F.length(d) - 1),
        F.pmod(_check_digit(d) + last - _check_digit(digits), F.lit(10)).cast("string")))


def _family(script: str, number: Column, syllables: int) -> Column:
    """Syllables that spell ``number``; different numbers below 80 ** ``syllables`` differ."""
    known = F.array(*[F.lit(c + v) for c in SYLLABLES[script][0] for v in SYLLABLES[script][1]])
    return F.concat(*[F.element_at(known, (F.floor(number / 80 ** i) % 80 + 1).cast("int"))
                      for i in range(syllables)])


def _person(kind: Column, drawn: Column, place: Column) -> Column:
    """A given and a family name; ``place`` tells apart those who drew the same one."""
    out = F.when(F.lit(False), F.lit(""))
    for known, given in GIVEN.items():
        script, names = known.split()[0], given.split()
        more = F.when(place > 1, _family(script, place, 4)).otherwise("")
        out = out.when(kind == known, F.concat(
            F.element_at(F.array(*map(F.lit, names)), (drawn % len(names) + 1).cast("int")), F.lit(" "),
            F.initcap(F.concat(_family(script, drawn, 4), more, F.lit(ENDINGS.get(known, ""))))))
    return out


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each row of ``entities (kind, entity)`` a surrogate of its own.

    Returns ``kind, entity, surrogate``.  ``kind`` is one of :data:`KINDS` or, for
    people, a script and a gender (:data:`GIVEN`); they get a given and a family name.
    """
    # a column of its own, so that it is hashed once and not for every character
    seeded = entities.distinct().withColumn("seed", F.sha2(F.concat_ws(
        "\n", F.lit(key), "kind", F.length("entity")), 256))
    kind, entity, seed = F.col("kind"), F.col("entity"), F.col("seed")
    is_person = kind.isin(*GIVEN)
    ending = F.regexp_extract(entity, r"\.[a-z]+$", 0)
    country = F.greatest(F.length(entity) - 10, F.lit(0))
    octets = F.split(entity, r"\.")
    address = F.array_join(F.transform(octets, lambda c, i: F.pmod(
        c.cast("int") + F.xxhash64(F.lit(key), F.array_join(F.slice(octets, F.lit(1), i), ".")),
        F.lit(256)).cast("string")), ".")
    others = seeded.where(~is_person).withColumn("surrogate", (
        F.when(kind == "email", F.concat(_permuted(
            F.regexp_replace(entity, r"\.[a-z]+$", ""), seed), ending))
        .when(kind == "ip", address).when(kind == "card", _card(entity, seed))
        .when(kind == "phone", F.concat(F.substring(entity, F.lit(1), country), _permuted(
            F.substring(entity, country + 1, F.length(entity)), seed)))
        .when(kind == "key", F.concat(F.substring(entity, 1, 4), _permuted(
            F.substring(entity, 5, 16), seed)))
        .when(kind == "ssn", _permuted(entity, seed)).otherwise(_permuted(entity, seed, marks=True))))
    # 80 ** 4 family names, so few people draw the same one
    drawn = F.pmod(F.xxhash64(F.lit(key), kind, entity), F.lit(80 ** 4))
    met = Window.partitionBy(F.split_part(kind, F.lit(" "), F.lit(1)), "drawn").orderBy("entity", "kind")
    people = seeded.where(is_person).withColumn("drawn", drawn).withColumn(
        "place", F.row_number().over(met)).withColumn(
        "surrogate", _person(kind, F.col("drawn"), F.col("place")))
    return others.select("kind", "entity", "surrogate").unionByName(
        people.select("kind", "entity", "surrogate"))


def _mentions(found: DataFrame) -> DataFrame:
    """What stands for what in each text: ``text_key, form, kind, entity, part, untitled``.

    ``found`` has the distinct matches of each text as ``forms``.  A surname belongs
    to a full name of the same text that ends with it, unless their titles tell
    different genders.  People are also looked for without their title; ``part`` says
    whether the form is the ``whole`` name or the ``family`` name.
    """
    gender = lambda form: F.when(form.rlike(f"^{_TITLED['female']}"), "female").when(
        form.rlike(f"^{_TITLED['male']}"), "male").otherwise("neutral")
    titled = F.filter("forms", lambda f: f.rlike(f"^(?:{'|'.join(_TITLED.values())})"))
    people = F.transform(titled, lambda f: F.named_struct(
        F.lit("gender"), gender(f), F.lit("name"), F.regexp_replace(f, LEAD, "")))
    each = found.select("text_key", people.alias("people"), F.explode("forms").alias("form")
                        ).withColumn("kind", _kind(F.col("form")))
    is_person = F.col("kind").isin(*TITLES)
    others = each.where(~is_person).select(
        "text_key", "form", "kind",
        F.when(F.col("kind").isin(*BY_DIGITS), F.regexp_replace("form", "[^0-9]", ""))
        .when(F.col("kind") == "email", F.lower("form"))
        .otherwise(F.regexp_replace("form", LEAD, "")).alias("entity"),
        F.lit(None).cast("string").alias("part"), F.lit(False).alias("untitled"))
    name, kind = F.col("name"), F.col("kind")
    same = lambda p: (((p["name"] == name) | p["name"].endswith(F.concat(F.lit(" "), name))) & (
        (p["gender"] == kind) | (p["gender"] == "neutral") | (kind == "neutral")))
    # told genders first, then the longest name
    owner = F.array_max(F.transform(F.filter("people", same), lambda p: F.named_struct(
        F.lit("told"), p["gender"] != "neutral", F.lit("n"), F.length(p["name"]),
        F.lit("name"), p["name"], F.lit("gender"), p["gender"])))
    whole = F.when(name.contains(" "), "whole").otherwise("family")
    form = lambda text, part, untitled: F.struct(
        text.alias("form"), F.lit(part).alias("part") if isinstance(part, str) else part.alias("part"),
        F.lit(untitled).alias("untitled"))
    named = (each.where(is_person).withColumn("name", F.regexp_replace("form", LEAD, ""))
             .withColumn("owner", owner).select(
        "text_key", F.concat_ws(" ", _script(F.col("owner.name")), "owner.gender").alias("kind"),
        F.col("owner.name").alias("entity"), F.inline(F.array(
            form(F.col("form"), whole, False), form(name, whole, True),
            form(F.substring_index(name, " ", -1), "family", True)))))
    return others.unionByName(named)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail addresses, names after a title, phone, card and social
    security numbers, IP addresses, passwords, tokens and access keys in ``text``.

    Once a title has told a name, its other mentions in the text go too, with or without
    title, in full or by surname.  A secret is any value that follows ``=`` or stands in
    quotes after a name like ``password`` or ``API_KEY``.  After a colon and without
    quotes, a ``secret`` or ``token`` needs 12 characters, or 6 with a digit, to tell it
    from prose.

    Returns the columns of ``docs``.  ``key`` decides the surrogates; without
    it they do not lead back to the entities.  Texts that hold none, null and
    empty ones stay as they are, and so do repeated rows.
    """
    holds = F.coalesce(F.col("text").rlike(PATTERN), F.lit(False))
    found = cut_lineage(docs.where(holds).select(
        F.md5(F.encode("text", "UTF-8")).alias("text_key"),
        F.array_distinct(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))).alias("forms")
    ).dropDuplicates(["text_key"]))
    mentions = cut_lineage(_mentions(found))
    chosen = assign_surrogates(mentions.select("kind", "entity"), key)
    # the digits of a surrogate go where the digits of this spelling are
    spelled = F.when(F.col("kind").isin(*BY_DIGITS), F.aggregate(
        F.split("form", ""), F.struct(F.lit("").alias("out"), F.lit(0).alias("n")),
        lambda s, c: F.when(c.between("0", "9"), F.struct(
            F.concat(s["out"], F.substring(F.col("surrogate"), s["n"] + 1, F.lit(1))).alias("out"),
            (s["n"] + 1).alias("n"))).otherwise(F.struct(
                F.concat(s["out"], c).alias("out"), s["n"].alias("n"))),
        lambda s: s["out"])).otherwise(F.concat(
            F.regexp_extract("form", LEAD, 0), F.when(F.col("part") == "family", F.substring_index(
                "surrogate", " ", -1)).otherwise(F.col("surrogate"))))
    longest_first = lambda a, b: F.length(b) - F.length(a)
    by_text = (mentions.join(chosen, ["kind", "entity"])
               .groupBy("text_key", "form").agg(F.min(spelled).alias("surrogate"),
                                                F.bool_or("untitled").alias("untitled"))
               .groupBy("text_key").agg(
                   F.map_from_entries(F.collect_list(F.struct("form", "surrogate"))).alias("_surrogates"),
                   F.array_join(F.array_sort(F.collect_list(F.when(F.col("untitled"), F.col("form"))),
                                             longest_first), "|").alias("_names")))

    def clean(pattern: Column) -> Column:
        """The text with every match of ``pattern`` replaced."""
        return F.array_join(F.zip_with(
            F.split(F.col("text"), pattern, -1), F.regexp_extract_all("text", pattern, F.lit(0)),
            lambda piece, form: F.concat(piece, F.coalesce(
                F.element_at(F.col("_surrogates"), form), F.lit("")))), "")

    named = F.concat(F.lit(PATTERN + r"|(?<![\p{L}\d])(?:"), "_names", F.lit(r")(?![\p{L}\d])"))
    text = F.when(F.col("_names") == "", clean(F.lit(PATTERN))).otherwise(clean(named))
    replaced = docs.where(holds).select(
        F.struct("*").alias("_row"), "text", F.md5(F.encode("text", "UTF-8")).alias("text_key")).join(
        by_text, "text_key").withColumn("text", text)
    return docs.where(~holds).unionByName(replaced.select(
        *["text" if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns]))
