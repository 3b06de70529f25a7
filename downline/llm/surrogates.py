"""Personal data replaced by keyed surrogates of the same type and format.

Found are e-mail and IPv4 addresses, phone numbers, card and account numbers, long
hexadecimal secrets, and names after a title.  One entity has one surrogate in all
documents, however its digits are grouped and whether or not it stands in capitals;
two entities never share one, and no surrogate equals an entity of the corpus.

A person named in full after a title is also found without the title in the same text, and
a title with only the surname there means the same person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downline.llm.hotkeys import join_counted
from downline.sources.storage import storage_root

_FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Κυρία"
_MALE = r"Mr|Herr|Monsieur|Señor|Sr|Господин|Κύριος"
_TITLE = rf"(?:{_FEMALE}|{_MALE}|Dr|Prof)\.? "
# Each part begins at one place only and has a bound, so the search stays linear in long words.
_EMAIL = (r"(?<![\p{L}\p{N}_%+-])[\p{L}\p{N}_%+-][\p{L}\p{N}._%+-]{0,254}+@[\p{L}\p{N}-]{1,63}+"
          r"(?:\.[\p{L}\p{N}-]{1,63}+){0,126}\.\p{L}{2,63}")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ADDRESS = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"
_PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
_SECRET = r"(?<![0-9A-Za-z])(?=[0-9A-Fa-f]{0,40}[A-Fa-f])[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])"
_NUMBER = r"(?<![\d.+-])(?:\d{3}-\d{2}-\d{4}|\d(?:[ -]?\d){12,18})(?![\d-])"
_PERSON = rf"(?<!\p{{L}}){_TITLE}\p{{Lu}}[\p{{L}}'’-]+(?: \p{{Lu}}[\p{{L}}'’-]+)?"
ENTITY = "|".join([_EMAIL, _ADDRESS, _PHONE, _SECRET, _NUMBER, _PERSON])

# Every entity has one of these, and most texts have none: a quick look spares them the search.
_HINT = rf"[@0-9]|[MFHSDPГΚ](?<!\p{{L}}[MFHSDPГΚ])(?:{'|'.join(t[1:] for t in f'{_FEMALE}|{_MALE}|Dr|Prof'.split('|'))})\.? |[A-Fa-f]{{32}}"

# Given names and the syllables of surnames, by script.
_NAMES = {
    "latin": {"f": ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sara"],
              "m": ["Adam", "Daniel", "David", "Julian", "Lucas", "Martin", "Oscar", "Simon"],
              "s": ["ba", "del", "fan", "gor", "hal", "kem", "lin", "mar", "nov", "per", "ras", "sol", "tan", "ver", "wil", "zan"]},
    "cyrillic": {"f": ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Юлия"],
                 "m": ["Антон", "Борис", "Виктор", "Егор", "Иван", "Максим", "Олег", "Павел"],
                 "s": ["ба", "вер", "гор", "дан", "жил", "зан", "кел", "лин", "мар", "нов", "пер", "рас", "сол", "тан", "фан", "хал"]},
    "greek": {"f": ["Άννα", "Ελένη", "Ειρήνη", "Ζωή", "Μαρία", "Νίκη", "Σοφία", "Χλόη"],
              "m": ["Άγγελος", "Ανδρέας", "Γιάννης", "Ηλίας", "Μάρκος", "Νίκος", "Παύλος", "Πέτρος"],
              "s": ["βα", "γορ", "δελ", "ζαν", "θαλ", "κεμ", "λιν", "μαρ", "νοβ", "περ", "ρασ", "σολ", "ταν", "φαν", "χαλ", "ψιν"]},
}


def _kind(value: Column) -> Column:
    return (F.when(value.contains("@"), "email").when(value.rlike(f"^{_ADDRESS}$"), "address")
            .when(value.rlike(r"^\p{L}+\.? \p{Lu}"), "person").when(value.rlike("^[0-9A-Fa-f]{32,128}$"), "secret")
            .otherwise("number"))


def _identity(kind: Column, value: Column) -> Column:
    """What two mentions of one entity have in common."""
    return (F.when(kind == "number", F.regexp_replace(value, "[^0-9]", ""))
            .when(kind == "person", F.lower(_name(value))).otherwise(F.lower(value)))


def _name(value: Column) -> Column:
    return F.regexp_replace(value, f"^{_TITLE}", "")


def _same_person(identity: Column, persons: Column) -> Column:
    """The first full name among ``persons`` with the surname ``identity``, or ``identity`` itself."""
    full = F.filter(persons, lambda name: F.substring_index(name, " ", -1) == identity)
    return F.coalesce(F.get(full, F.lit(0)), identity)


def _surrogate(key: str) -> tuple[Column, Column]:
    """``digest``, and from it the candidate for ``kind``, ``identity``, ``gender`` and ``attempt``."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), "kind", "identity", F.col("attempt").cast("string")).cast("binary"), 256)
    part = lambda i: F.conv(F.substring("digest", F.lit(1) + (i * 2) % 62, F.lit(2)), 16, 10).cast("int") + F.floor(i / 31).cast("int")

    def letter(c: Column, i: Column) -> Column:
        span = lambda first, count: F.substring(
            F.lit("".join(chr(first + j) for j in range(count))), part(i) % count + 1, F.lit(1))
        return (F.when(c.rlike("[0-9]"), (part(i) % 10).cast("string"))
                .when((F.col("kind") == "secret") & c.rlike("[a-f]"), span(0x61, 6))
                .when(c.rlike(r"\p{IsCyrillic}"), span(0x430, 32)).when(c.rlike(r"\p{IsGreek}"), span(0x3B1, 17))
                .when(c.rlike(r"\p{L}"), span(0x61, 26)).otherwise(c))

    scrambled = lambda value: F.array_join(F.transform(F.split(value, ""), letter), "")
    # The top-level domain "example" is reserved, and so are addresses from 240.0.0.0 on.
    email = F.concat(scrambled(F.regexp_replace("identity", r"\.\p{L}+$", "")),
                     F.when(F.col("attempt") > 2, F.substring("digest", 1, 12)).otherwise(""), F.lit(".example"))
    octets = F.concat_ws(".", (F.when(F.col("attempt") > 4, part(F.lit(0)) % 223 + 1).otherwise(part(F.lit(0)) % 16 + 240)).cast("string"),
                         *(part(F.lit(i)).cast("string") for i in (1, 2, 3)))

    def name(script: str) -> Column:
        pool = _NAMES[script]
        pick = lambda words, i: F.element_at(F.array(*map(F.lit, words)), part(F.lit(i)) % len(words) + 1)
        given = F.when(F.col("gender") == "f", pick(pool["f"], 0)).when(F.col("gender") == "m", pick(pool["m"], 0)) \
            .otherwise(pick(pool["f"] + pool["m"], 0))
        more = F.concat(*(F.when(F.col("attempt") > i, pick(pool["s"], 3 + i)).otherwise("") for i in range(1, 8)))
        surname = F.initcap(F.concat(pick(pool["s"], 1), pick(pool["s"], 2), pick(pool["s"], 3), more))
        return F.when(F.col("identity").contains(" "), F.concat_ws(" ", given, surname)).otherwise(surname)

    person = F.when(F.col("identity").rlike(r"\p{IsCyrillic}"), name("cyrillic")) \
        .when(F.col("identity").rlike(r"\p{IsGreek}"), name("greek")).otherwise(name("latin"))
    return digest, (F.when(F.col("kind") == "email", email).when(F.col("kind") == "address", octets)
                    .when(F.col("kind") == "person", person).otherwise(scrambled(F.col("identity"))))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add a distinct ``surrogate`` to each ``kind`` and ``identity``.

    Of entities that want the same surrogate the first keeps it; the others, and those
    that hit an entity of the corpus, try again with the next attempt's hash.
    """
    digest, surrogate = _surrogate(key)
    known = entities.select("kind", F.col("identity").alias("wanted"))
    waiting, done = entities.withColumn("attempt", F.lit(1)), None
    while True:
        wanting = (waiting.withColumn("digest", digest).withColumn("surrogate", surrogate)
                   .withColumn("wanted", F.lower("surrogate")).drop("digest").checkpoint())
        taken = known if done is None else known.unionByName(done.select("kind", "wanted"))
        first = (wanting.groupBy("kind", "wanted").agg(F.min("identity").alias("identity"))
                 .join(taken, ["kind", "wanted"], "left_anti"))
        won = wanting.join(first, ["kind", "wanted", "identity"], "left_semi")
        done = (won if done is None else done.unionByName(won)).checkpoint()
        waiting = wanting.join(done, ["kind", "identity"], "left_anti").drop("surrogate", "wanted") \
            .withColumn("attempt", F.col("attempt") + 1).checkpoint()
        if waiting.isEmpty():
            return done.drop("attempt", "wanted")


def _in_format(value: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate as this mention writes it: its grouping of digits, capitals and title."""
    digits = lambda text: F.length(F.regexp_replace(text, "[^0-9]", ""))
    grouped = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substring(surrogate, digits(F.substring(value, F.lit(1), i + 1)), F.lit(1))).otherwise(c)), "")
    capitals = (F.upper(value) == value) & (F.lower(value) != value)
    return (F.when(kind == "number", grouped)
            .when(kind == "person", F.concat(F.regexp_extract(value, f"^{_TITLE}", 0), F.when(
                _name(value).contains(" "), surrogate).otherwise(F.substring_index(surrogate, " ", -1))))
            .when(capitals, F.upper(surrogate)).otherwise(surrogate))


def replace_personal_data(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace every entity in ``text`` and add ``replaced``, the number of replacements.

    The same secret ``key`` gives the same surrogates in later runs, but for the rare
    ones that had to change because another entity had them.  Whoever knows the key can test
    guesses, so it must stay secret.  Null and clean texts stay as they are.  Long texts and long words
    take time in proportion to their length.  Mentions of a person without a title are replaced
    but not counted.  A column ``replaced`` is overwritten.
    """
    storage_root(documents.sparkSession)
    columns = [c for c in documents.columns if c != "replaced"]
    found = F.regexp_extract_all(F.col(text), F.lit(ENTITY), F.lit(0))
    row = F.xxhash64(text), F.xxhash64(F.lit(1), F.col(text))
    hinted = F.coalesce(F.col(text).rlike(_HINT), F.lit(False))
    persons = F.filter(F.transform("values", lambda v: F.when(_kind(v) == "person", F.lower(_name(v)))), lambda name: name.contains(" "))
    own = _identity(F.col("kind"), F.col("value"))
    mentions = (documents.filter(hinted).select(row[0].alias("r1"), row[1].alias("r2"), F.array_distinct(found).alias("values"))
                .select("r1", "r2", persons.alias("persons"), F.explode("values").alias("value"))
                .withColumn("kind", _kind(F.col("value")))
                .withColumn("identity", F.when((F.col("kind") == "person") & ~own.contains(" "), _same_person(own, F.col("persons")))
                            .otherwise(own)).drop("persons").checkpoint())
    gender = F.when(F.col("kind") == "person", F.when(F.col("value").rlike(f"^(?:{_FEMALE})\\.? "), "f")
                    .when(F.col("value").rlike(f"^(?:{_MALE})\\.? "), "m"))
    entities = (mentions.groupBy("kind", "identity").agg(F.min(gender).alias("gender"), F.count("*").alias("n")).checkpoint())
    known = assign_surrogates(entities, key)
    # Documents of equal text have equal mentions, so each text's replacements are kept once, with its number of documents.
    named = F.when((F.col("kind") == "person") & _name(F.col("value")).contains(" "), _name(F.col("value")))
    replacements = (join_counted(mentions, known, ["kind", "identity"], "n")
                    .select("r1", "r2", F.struct("value", _in_format(F.col("value"), F.col("kind"), F.col("surrogate")).alias("surrogate"))
                            .alias("pair"), F.when(named.isNotNull(), F.struct(named.alias("name"), "surrogate")).alias("person"))
                    .groupBy("r1", "r2").agg(F.collect_set("pair").alias("pairs"), F.collect_set("person").alias("__persons"),
                                             F.count("*").alias("mentions"))
                    .select("r1", "r2", F.map_from_entries("pairs").alias("__by_value"), "__persons",
                            (F.col("mentions") / F.size("pairs")).alias("__rows")).checkpoint())
    rows = documents.select(*columns)
    touched = F.when(hinted, F.col(text).rlike(ENTITY)).otherwise(False)
    clean = rows.filter(~touched).withColumn("replaced", F.lit(0))
    # Between the entities stand names without a title.
    whole_word = lambda name: F.concat(F.lit(r"(?<!\p{L})\Q"), name, F.lit(r"\E(?!\p{L})"))
    rename = lambda part: F.aggregate("__persons", part, lambda done, p: F.regexp_replace(done, whole_word(p["name"]), p["surrogate"]))
    changed = (join_counted(rows.filter(touched).withColumns({"r1": row[0], "r2": row[1]}), replacements, ["r1", "r2"], "__rows")
               .withColumns({"__parts": F.transform(F.split(F.col(text), ENTITY, -1), rename), "__found": found})
               .withColumns({text: F.array_join(F.zip_with("__parts", "__found", lambda part, value: F.concat(
                   part, F.when(value.isNull(), "").otherwise(F.element_at("__by_value", value)))), ""),
                             "replaced": F.size("__found")})
               .select(*columns, "replaced"))
    return clean.unionByName(changed)
