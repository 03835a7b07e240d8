"""Personal data and secrets replaced by keyed surrogates of the same kind and format.

A surrogate depends on a secret key and on the entity without its formatting, so
every mention of an entity gets the same one, in any document and spelling.
Different entities get different surrogates: where two draws meet, or a draw meets
an entity that occurs in the texts, one of them is drawn again. Surrogates of names,
secrets and addresses leave more choice with every draw, so there are always enough.
Given and family names are entities of their own: "Mr John Smith" and "Mr Smith"
keep a family name in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import checkpointed

# titles by the gender they tell; the name after them is replaced
TITLES = {"m": ["Mr", "Herr", "Señor", "Monsieur", "Господин"],
          "f": ["Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Госпожа"]}

# given names and syllables for family names, by script and gender
GIVEN = {"latin m": ["Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Simon"],
         "latin f": ["Alba", "Clara", "Diana", "Emma", "Flora", "Ines", "Julia", "Laura", "Nora", "Vera"],
         "cyrillic m": ["Антон", "Борис", "Глеб", "Иван", "Лев", "Макар", "Олег", "Павел", "Роман", "Фёдор"],
         "cyrillic f": ["Алла", "Вера", "Дарья", "Жанна", "Инна", "Лидия", "Нина", "Ольга", "Софья", "Юлия"]}
SYLLABLES = {"latin": ["ba", "del", "fo", "gar", "hol", "ken", "lin", "mor", "ne", "par", "ri", "sel", "ta", "vin", "wes", "zan"],
             "cyrillic": ["ба", "вел", "го", "дар", "жил", "зор", "ки", "лан", "мир", "но", "пел", "ру", "сам", "тол", "фе", "чар"]}

# what stands before a secret or a name and stays in the text
def _key_lead(words: str) -> str:
    """A key that holds one of the words, such as ``DB_PASSWORD=``, ``secretKey:`` or ``"token": "``."""
    part, sign = r"[\p{L}\p{N}_-]", r"[\"']?\s{0,2}[=:]"
    # most words are no keys, which the sign after them tells at once
    return (rf"(?<!{part})(?={part}*+{sign}){part}*?(?i:{words})s?(?:[\p{{Lu}}\p{{N}}_-]{part}*+)?"
            rf"{sign}\s{{0,2}}[\"']?")


PASSWORD_LEAD = _key_lead("password|passwd")
SECRET_LEAD = _key_lead("password|passwd|secret|token|api[_-]?key")
TITLE_LEAD = {gender: r"(?:" + "|".join(titles) + r")\.?\s" for gender, titles in TITLES.items()}

# one alternative per kind; the first that matches at a place wins
PATTERNS = {
    # in an address such as https://user:password@host; most places fail at the colon, before the long look back
    "address password": r"(?<=:)(?<=://[^\s/:@]{1,64}:)[^\s/@]+(?=@)",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    # passwords can be short, and in quotes hold blanks
    "password": PASSWORD_LEAD + r"(?:(?<=\")[^\"\r\n]+(?=\")|(?<=')[^'\r\n]+(?=')|[^\s\"']{3,}[^\s\"'.,;:!?)])",
    "secret": SECRET_LEAD + r"(?:(?<=[\"'])[^\s\"']{4,}(?=[\"'])|[^\s\"']{7,}[^\s\"'.,;:!?)])",
    "name": r"\b(?:" + "|".join(TITLE_LEAD.values()) + r")\p{Lu}[\p{L}'-]+(?:\s\p{Lu}[\p{L}'-]+)?",
    "access key": r"\bA[KS]IA[A-Z0-9]{16}\b|\b[0-9a-f]{32,64}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d)"
             r"|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)",
}
# none starts inside a word, which spares most positions of a text the alternatives
ANY = r"(?<![\p{L}\p{N}])(?:" + "|".join(PATTERNS.values()) + ")"


def _mention(found: Column) -> Column:
    """``lead, parts`` of a match; the lead is a title or the name of a secret.

    A part is ``entity, kind, form``. Names have one for each word, all others have one.
    """
    lead = F.regexp_extract(found, f"^(?:{SECRET_LEAD}|{'|'.join(TITLE_LEAD.values())})", 0)
    entity = F.substring(found, F.length(lead) + 1, F.length(found))
    script = F.when(entity.rlike(r"^\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    kind = (F.when(lead.rlike("[=:]"), "secret")
            .when(lead.rlike("^" + TITLE_LEAD["m"]), F.concat(script, F.lit(" m")))
            .when(lead != "", F.concat(script, F.lit(" f")))
            .when(entity.contains("@"), "email")
            .when(entity.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip")
            .when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$"), "ssn")
            .when(entity.rlike(f"^{PATTERNS['iban']}$") & ~entity.rlike("^A[KS]IA"), "iban")
            .when(entity.rlike(r"^\d[\d -]{12,}$") & (F.length(F.regexp_replace(entity, r"\D", "")) >= 13), "card")
            .when(entity.rlike(r"^[+(\d][+()\d .-]*$"), "phone").otherwise("secret"))

    def part(entity: Column, kind: Column) -> Column:
        return F.struct(entity.alias("entity"), kind.alias("kind"), _form(entity, kind).alias("form"))

    words = F.split(entity, r"\s")
    parts = F.when(kind.rlike(" [mf]$"), F.transform(words, lambda word, i: part(
        word, F.when(i == F.size(words) - 1, F.concat(script, F.lit(" family"))).otherwise(kind)))
    ).otherwise(F.array(part(entity, kind)))
    return F.struct(lead.alias("lead"), parts.alias("parts"))


def _form(entity: Column, kind: Column) -> Column:
    """An entity without its formatting: digits only, or in lower case where case means nothing."""
    return (F.when(kind.isin("card", "phone", "ssn"), F.regexp_replace(entity, r"\D", ""))
            .when(kind == "iban", F.regexp_replace(entity, " ", ""))
            .when(kind.isin("secret", "ip"), entity).otherwise(F.lower(entity)))


def _draws(key: str, kind: Column, form: Column, attempt: Column) -> Column:
    """64 numbers below 2**16 that depend on all four."""
    seed = F.concat_ws("\x1f", F.lit(key), kind, form, attempt.cast("string"))
    digest = F.concat(*(F.sha2(F.concat(F.lit(f"{i}\x1f"), seed), 512) for i in range(2)))
    return F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.conv(
        F.substring(digest, i * 4 + 1, F.lit(4)), 16, 10).cast("int"))


def _like(entity: Column, draws: Column, fixed: int = 0) -> Column:
    """The same format with other letters and digits; the first ``fixed`` characters stay."""
    hexadecimal = entity.rlike("^[0-9a-f]+$")
    letters = {"[a-f]": "abcdef", "[a-z]": "abcdefghijklmnopqrstuvwxyz", "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}

    def other(c: Column, i: Column) -> Column:
        draw = F.element_at(draws, i % 64 + 1) + F.floor(i / 64).cast("int")
        pick = lambda chars: F.substring(F.lit(chars), (draw % len(chars)).cast("int") + 1, F.lit(1))
        return (F.when(i < fixed, c).when(c.rlike("[0-9]"), pick("0123456789"))
                .when(hexadecimal, pick(letters["[a-f]"])).when(c.rlike("[A-Z]"), pick(letters["[A-Z]"]))
                .when(c.rlike(r"\p{L}"), pick(letters["[a-z]"])).otherwise(c))

    return F.array_join(F.transform(F.split(entity, ""), other), "")


def _digits_into(entity: Column, digits: Column) -> Column:
    """``entity`` with its digits replaced in order by those of a string."""
    parts = F.split(entity, "")
    places = F.transform(parts, lambda c: F.when(c.rlike("[0-9]"), 1).otherwise(0))
    return F.array_join(F.transform(parts, lambda c, i: F.when(c.rlike("[0-9]"), F.substring(
        digits, F.aggregate(F.slice(places, F.lit(1), i + 1), F.lit(0), lambda n, x: n + x), F.lit(1))).otherwise(c)), "")


def _with_check_digit(digits: Column) -> Column:
    """A card number whose last digit is set so that the Luhn sum is a multiple of ten."""
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    doubled = F.transform(F.split(F.reverse(body), ""), lambda c, i: F.when(
        i % 2 == 0, (c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5).cast("int")).otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda n, x: n + x)
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def _surrogate(entity: Column, kind: Column, draws: Column, attempt: Column) -> Column:
    """A replacement for one part of a mention, in its format; later attempts have more to choose from."""
    number = F.regexp_replace(entity, r"\D", "")

    def syllables(script: str, count: Column) -> Column:
        of_script = F.array(*map(F.lit, SYLLABLES[script]))
        return F.array_join(F.transform(F.slice(draws, F.lit(2), F.least(count, F.lit(60))),
                                        lambda draw: F.element_at(of_script, draw % 16 + 1)), "")

    local, domain = F.substring_index(entity, "@", 1), F.transform(F.slice(draws, 33, 8), lambda d: F.substring(
        F.lit("abcdefghijklmnopqrstuvwxyz"), d % 26 + 1, F.lit(1)))
    out = (F.when(kind == "email", F.concat(_like(F.lower(local), draws), F.lit("@"), F.array_join(domain, ""), F.lit(".example")))
           # 240.0.0.0 and up is assigned to nobody, and neither is 2001:db8::, which has room for all
           .when((kind == "ip") & (attempt > 8), F.concat(F.lit("2001:db8:"), F.array_join(F.transform(
               F.slice(draws, 1, 6), lambda d: F.lower(F.hex(d))), ":")))
           .when(kind == "ip", F.concat_ws(".", 240 + F.element_at(draws, 1) % 16, *(
               F.element_at(draws, k) % 256 for k in (2, 3, 4))))
           .when(kind == "card", _digits_into(entity, _with_check_digit(_like(number, draws, fixed=1))))
           .when(kind == "phone", _digits_into(entity, _like(number, draws, fixed=1)))
           .when(kind == "ssn", _digits_into(entity, _like(number, draws)))
           .when(kind == "iban", _like(entity, draws, fixed=2))
           .when(entity.rlike("^A[KS]IA"), _like(entity, draws, fixed=4)))
    for group, given in GIVEN.items():
        first = F.element_at(F.array(*map(F.lit, given)), F.element_at(draws, 1) % len(given) + 1)
        out = out.when(kind == group, F.concat(first, syllables(group.split()[0], attempt)))
    for script in SYLLABLES:
        out = out.when(kind == f"{script} family", F.initcap(syllables(script, attempt + 4)))
    # a short secret, or one of hardly anything but symbols, would have too few surrogates in its own format
    few = (F.length(F.regexp_replace(entity, r"[^\p{L}0-9]", "")) < 6) | (F.length(entity) < 8) | (attempt > 3)
    wide = F.rpad(F.regexp_replace(entity, r"[^\p{L}0-9]", "x"),
                  F.greatest(F.length(entity), F.lit(8)) + F.greatest(attempt - 3, F.lit(0)), F.lit("x"))
    return out.otherwise(_like(F.when(few, wide).otherwise(entity), draws))


def replace_personal_data(documents: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text",
                          count_col: str | None = None) -> DataFrame:
    """``documents`` with e-mail and IP addresses, phone, card, account and social security numbers,
    secrets, access keys, passwords in addresses and names after a title replaced in the text.

    Everything else stays as it is; ``count_col`` names a column to add with the
    number of replacements. The same ``key`` gives the same surrogates again,
    unless one had to be drawn anew. Null and empty texts stay. ``documents`` is
    read twice and has to give the same rows both times.
    """
    text = F.col("row").getField(text_col)
    rows = documents.select(F.struct("*").alias("row"))
    has_entities = F.coalesce(text.rlike(ANY), F.lit(False))
    # only texts with entities are stored and joined; all others pass through where they are read
    rest = rows.where(~has_entities)
    rows = checkpointed(rows.where(has_entities).select(
        "row", F.xxhash64(F.col("row").getField(id_col), text).alias("of"),
        F.regexp_extract_all(text, F.lit(ANY), 0).alias("found")))
    entities = checkpointed(rows.select("of", F.explode("found").alias("m"))
                            .select("of", F.explode(_mention(F.col("m"))["parts"]).alias("m"))
                            .select("of", "m.kind", "m.form").distinct())
    # only documents with an entity that was drawn again find an entry here
    attempts = (entities.join(_redrawn(entities, key), ["kind", "form"])
                .groupBy("of").agg(F.map_from_entries(F.collect_list(F.struct(
                    F.concat_ws(" ", "kind", "form"), "attempt"))).alias("attempts")))

    def replaced(part: Column) -> Column:
        attempt = F.coalesce(F.element_at("attempts", F.concat_ws(" ", part["kind"], part["form"])), F.lit(0))
        return F.transform(F.array(_draws(key, part["kind"], part["form"], attempt)),
                           lambda draws: _surrogate(part["entity"], part["kind"], draws, attempt))[0]

    # an entity stands after each part of the text but the last
    new = F.array_join(F.zip_with(
        F.split(text, ANY, -1), F.transform(F.transform("found", _mention), lambda m: F.concat(
            m["lead"], F.array_join(F.transform(m["parts"], replaced), " "))),
        lambda part, surrogate: F.concat(part, F.coalesce(surrogate, F.lit("")))), "")
    edited = rows.join(attempts, "of", "left").withColumn("row", F.col("row").withField(f"`{text_col}`", new))

    def counted(df: DataFrame, count: Column) -> DataFrame:
        return df.select("row.*", *([count.cast("bigint").alias(count_col)] if count_col else []))

    return counted(edited, F.size("found")).union(counted(rest, F.lit(0)))


def _redrawn(mentions: DataFrame, key: str) -> DataFrame:
    """``kind, form, attempt`` of the entities whose first surrogate was taken."""
    def draw(df: DataFrame) -> DataFrame:
        drawn = F.transform(F.array(_draws(key, F.col("kind"), F.col("form"), F.col("attempt"))),
                            lambda draws: _surrogate(F.col("form"), F.col("kind"), draws, F.col("attempt")))[0]
        # drawing costs far more than its few bytes tell, so it is spread over as many tasks as a shuffle
        spread = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "kind", "form")
        return checkpointed(spread.withColumn("drawn", _form(drawn, F.col("kind"))))

    entities = draw(mentions.groupBy("kind", "form").agg(F.lit(0).alias("attempt")))
    real = entities.select("kind", F.col("form").alias("drawn")).distinct()
    while True:
        first = entities.groupBy("kind", "drawn").agg(F.min("form").alias("first"), F.count("*").alias("n"))
        clashes = checkpointed(
            entities.join(first.where("n > 1"), ["kind", "drawn"]).where("form <> first").select("kind", "form")
            .unionByName(entities.join(real, ["kind", "drawn"]).select("kind", "form")).distinct())
        if clashes.isEmpty():
            return entities.where("attempt > 0").select("kind", "form", "attempt")
        again = clashes.withColumn("again", F.lit(1))
        entities = draw(entities.drop("drawn").join(again, ["kind", "form"], "left")
                        .select("kind", "form", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")))
