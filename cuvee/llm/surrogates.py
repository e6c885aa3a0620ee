"""Personal data and secrets in texts replaced by keyed surrogates of the same kind.

Everything is DataFrame functions; no Python runs on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.llm.storage import stored

MALE = r"Mr|Herr|Monsieur|Señor|Sr|Signor|господин|г-н"
FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|госпожа|г-жа"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: A name, perhaps after initials.
_NAME = r"(?:(?:\p{Lu}\.)+ )*(?:\p{Lu}\.)*\p{Lu}[\p{L}'-]+"
#: What is looked for, in this order at each place of a text.
ENTITIES = "|".join(
    [
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
        r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,}+(?![0-9A-Za-z])",
        r"(?<![0-9A-Za-z])\d{4}(?:[ -]?\d{4}){3}(?![0-9A-Za-z])",
        r"(?<![0-9A-Za-z])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?![0-9A-Za-z])",
        r"\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?![0-9A-Za-z])",
        r"(?<![0-9A-Za-z-])\d{3}-\d{2,3}-\d{4}(?![0-9A-Za-z-])",
        rf"(?<!\p{{L}})(?:{MALE}|{FEMALE})\.? {_NAME}(?: {_NAME}){{0,2}}",
    ]
)
LATIN = "ba de fi go lu ma ne ri so tu va ke li mo ra se"
CYRILLIC = "ба де фи го лу ма не ри со ту ва ке ли мо ра се"
GREEK = "βα δε φι γο λου μα νε ρι σο του βα κε λι μο ρα σε"
#: From this draw on, addresses and numbers may be longer than the values that they replace.
WIDER = 4


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _digest(identity: Column, key: str, draw: Column) -> Column:
    return F.sha2(F.concat_ws("\0", F.lit(key), identity, draw.cast("string")), 512)


def _number(digest: Column, k: Column | int) -> Column:
    """The k-th pair of hex digits as a number from 0 to 255."""
    at = F.pmod(F.lit(k) if isinstance(k, int) else k, F.lit(64)) * 2 + 1
    return F.conv(digest.substr(at.cast("int"), F.lit(2)), 16, 10).cast("int")


def _each_character(text: Column, replace: Callable[[Column, Column], Column]) -> Column:
    """Replace letters and digits; the k-th of them, from 0, gets the same value in any format."""

    def one(i: Column) -> Column:
        character = text.substr(i, F.lit(1))
        before = F.regexp_replace(text.substr(F.lit(1), i - 1), "[^0-9A-Za-z]", "")
        return F.when(character.rlike("[0-9A-Za-z]"), replace(character, F.length(before))).otherwise(character)

    return F.when(F.length(text) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), one), "")).otherwise("")


def _letter(number: Column, letters: str, like: Column) -> Column:
    new = F.lit(letters).substr(F.pmod(number, F.lit(len(letters))) + 1, F.lit(1))
    return F.when(like.rlike("[A-Z]"), F.upper(new)).otherwise(new)


def _scrambled(text: Column, digest: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    def replace(character: Column, k: Column) -> Column:
        number = _number(digest, k)
        return F.when(character.rlike("[0-9]"), F.pmod(number, F.lit(10)).cast("string")).otherwise(_letter(number, letters, character))

    return _each_character(text, replace)


def _kind(entity: Column) -> Column:
    return (
        F.when(entity.contains("@"), "email")
        .when(entity.rlike(r"^\d+(\.\d+){3}$"), "address")
        .when(entity.rlike(r"^[0-9a-fA-F]{32,}$"), "secret")
        .when(entity.rlike(r"^\d{4}([ -]?\d{4}){3}$"), "card")
        .when(entity.rlike(r"^[+(0-9]"), "number")
        .otherwise("person")
    )


def _names(entity: Column) -> tuple[Column, Column]:
    """The title of a person and the identities of the names after it: given names with
    the title's gender, and the family name, which is the last."""
    words = F.split(entity, " ")
    gender = F.when(words[0].rlike(rf"^({FEMALE})\.?$"), "f").otherwise("m")
    last = F.size(words) - 1
    kind = lambda i: F.when(i == last, "family").otherwise(F.concat(F.lit("given-"), gender))
    named = F.transform(words, lambda w, i: F.concat(kind(i), F.lit(":"), F.lower(w)))
    return words[0], F.slice(named, F.lit(2), F.greatest(last, F.lit(0)))


def _people(entities: Column) -> Column:
    """(word, identity) of each name, without initials, that stands after a title."""
    bare = lambda w: F.regexp_replace(w, r"^(\p{Lu}\.)+|('s|['-]+)$", "")
    each = lambda e: F.zip_with(
        F.slice(F.split(e, " "), F.lit(2), F.size(F.split(e, " "))), _names(e)[1], lambda w, n: F.struct(bare(w).alias("word"), n.alias("identity"))
    )
    named = F.flatten(F.transform(F.filter(entities, lambda e: _kind(e) == "person"), each))
    return F.filter(named, lambda p: F.length(p["word"]) > 1)


def identities(entity: Column) -> Column:
    """What an entity is, whatever its format: one string, or one for each of a person's names."""
    kind = _kind(entity)
    plain = F.when(kind.isin("email", "address"), F.lower(entity)).otherwise(F.lower(F.regexp_replace(entity, "[^0-9A-Za-z]", "")))
    return F.when(kind == "person", _names(entity)[1]).otherwise(F.array(F.concat(kind, F.lit(":"), plain)))


def _made_name(identity: Column, digest: Column, draw: Column) -> Column:
    """A name of the same script and gender; later draws are longer, so they never run out."""
    cyrillic = identity.rlike(r"\p{IsCyrillic}")
    greek = identity.rlike(r"\p{IsGreek}")
    syllables = F.split(F.when(cyrillic, F.lit(CYRILLIC)).when(greek, F.lit(GREEK)).otherwise(F.lit(LATIN)), " ")
    parts = F.transform(F.sequence(F.lit(0), 3 + draw), lambda k: F.element_at(syllables, F.pmod(_number(digest, k), F.lit(16)) + 1))
    ending = (
        F.when(identity.startswith("given-f:"), F.when(cyrillic, "на").when(greek, "να").otherwise("na"))
        .when(identity.startswith("given-m:"), F.when(cyrillic, "н").when(greek, "ν").otherwise("n"))
        .otherwise(F.when(cyrillic, "к").when(greek, "κ").otherwise("k"))
    )
    return F.initcap(F.concat(F.array_join(parts, ""), ending))


def _made_value(value: Column, kind: Column, digest: Column, draw: Column) -> Column:
    """A value of the same kind and format.

    Short formats, such as addresses of four digits, can run out of values. So draws from
    ``WIDER`` on take any address, and add a digit to a number for each draw."""
    user, domain = F.split_part(value, F.lit("@"), F.lit(1)), F.split_part(value, F.lit("@"), F.lit(2))
    ending = F.regexp_extract(F.lower(domain), r"\.(com|net|org)$", 1)
    host = F.array_join(F.transform(F.sequence(F.lit(40), F.lit(47)), lambda k: _letter(_number(digest, k), "abcdefghijklmnopqrstuvwxyz", F.lit("a"))), "")
    email = F.concat(_scrambled(user, digest), F.lit("@"), host, F.lit(".example."), F.when(ending == "", "com").otherwise(ending))
    octet = lambda o, i: (
        F.when(draw >= WIDER, _number(digest, i))
        .when(F.length(o) == 1, F.pmod(_number(digest, i), F.lit(10)))
        .when(F.length(o) == 2, 10 + F.pmod(_number(digest, i), F.lit(90)))
        .otherwise(100 + F.pmod(_number(digest, i), F.lit(156)))
    )
    address = F.array_join(F.transform(F.split(value, r"\."), lambda o, i: octet(o, i).cast("string")), ".")
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    more = F.transform(F.sequence(F.lit(WIDER), draw), lambda k: F.pmod(_number(digest, 32 + k), F.lit(10)).cast("string"))
    longer = F.when(draw >= WIDER, F.array_join(more, "")).otherwise("")
    number = F.concat(country, _scrambled(value.substr(F.length(country) + 1, F.length(value)), digest), longer)
    passes = lambda c: F.call_function("luhn_check", F.regexp_replace(c, "[^0-9]", ""))
    ends = lambda c: F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(c.substr(F.lit(1), F.length(c) - 1), d.cast("string")))
    card = _let(_scrambled(value, digest), lambda c: F.when(passes(value), F.filter(ends(c), passes)[0]).otherwise(c))
    return (
        F.when(kind == "email", email)
        .when(kind == "address", address)
        .when(kind == "secret", _scrambled(value, digest, "abcdef"))
        .when(kind == "card", card)
        .otherwise(number)
    )


def surrogate(entity: Column, key: str, draws: Column | None = None) -> Column:
    """The replacement of an entity. ``draws`` maps identities to the number of a later draw."""
    draw = lambda identity: F.lit(0) if draws is None else F.coalesce(F.element_at(draws, identity), F.lit(0))
    title, names = _names(entity)
    made = F.transform(names, lambda n: _let(_digest(n, key, draw(n)), lambda digest: _made_name(n, digest, draw(n))))
    drawn = lambda own: _let(_digest(own, key, draw(own)), lambda d: _let(_kind(entity), lambda kind: _made_value(entity, kind, d, draw(own))))
    value = _let(identities(entity)[0], drawn)
    return F.when(_kind(entity) == "person", F.concat_ws(" ", title, F.array_join(made, " "))).otherwise(value)


def _redraws(found: DataFrame, key: str) -> DataFrame | None:
    """(identity, draw) of those whose first surrogate is another's too, or somebody's real value."""
    now = found.groupBy("identity").agg(F.min("sample").alias("sample")).withColumn("draw", F.lit(0))
    while True:  # later draws come from ever more values, so clashes end
        one = F.create_map("identity", "draw")
        name = _let(_digest(F.col("identity"), key, F.col("draw")), lambda d: _made_name(F.col("identity"), d, F.col("draw")))
        kind = F.split_part("identity", F.lit(":"), F.lit(1))
        person = kind.rlike("^(given|family)")
        value = F.when(person, F.concat(kind, F.lit(":"), F.lower(name))).otherwise(
            _let(surrogate(F.col("sample"), key, one), lambda made: identities(made)[0])
        )
        now = stored(now.select("identity", "sample", "draw", value.alias("made")), "surrogates")
        owner = now.groupBy("made").agg(F.min("identity").alias("owner"), F.count("*").alias("n")).where("n > 1").select(F.col("made").alias("_made"), "owner")
        real = now.select(F.col("identity").alias("_real")).distinct()
        marked = now.join(owner, F.col("made") == F.col("_made"), "left").join(real, F.col("made") == F.col("_real"), "left")
        clash = F.coalesce(F.col("owner") != F.col("identity"), F.lit(False)) | F.col("_real").isNotNull()
        if marked.where(clash).isEmpty():
            changed = now.where("draw > 0").select("identity", "draw")
            return None if changed.isEmpty() else changed
        now = marked.select("identity", "sample", (F.col("draw") + clash.cast("int")).alias("draw"))


def replace_personal_data(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents with every detected entity in ``text`` replaced.

    Detected are e-mail and IP addresses, card, telephone and similar numbers, long hex
    secrets, and names after a title, which are then replaced all over their text. One value gets one surrogate in the whole corpus,
    in whatever format it is written, and two values never share one: after a first draw,
    those that clash are drawn again, if need be in a longer format. Without ``key`` the surrogates cannot be derived.
    Null texts stay null; other columns, row order within a text and everything between
    entities stay as they are."""
    names = [f"`{c}`" for c in documents.columns]
    body = F.col(f"`{text}`")
    entities = F.regexp_extract_all(body, F.lit(ENTITIES), F.lit(0))
    has = body.rlike(ENTITIES)
    each = documents.where(has).select(F.xxhash64(body).alias("_text"), F.explode(F.array_distinct(entities)).alias("sample"))
    found = stored(each.select("_text", "sample", F.explode(identities(F.col("sample"))).alias("identity")), "entities")
    changed = _redraws(found, key)
    rows, draws = documents, None
    if changed is not None:
        # Redraws depend on the text alone, so they are gathered for each text that needs one.
        own = found.select("_text", "identity").distinct().join(changed, "identity")
        own = own.groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct("identity", "draw"))).alias("_draws"))
        rows = documents.join(own, F.xxhash64(body) == F.col("_text"), "left")
        draws = F.coalesce("_draws", F.create_map().cast("map<string,int>"))
    rows = rows.withColumn("_people", F.when(has, _people(entities)))
    words = F.array_join(F.array_distinct(F.col("_people.word")), "|")
    mentions = F.concat(F.lit(ENTITIES + r"|(?<!\p{L})(?:"), words, F.lit(r")(?!\p{L})"))
    rows = rows.withColumn("_pattern", F.when(F.size("_people") > 0, mentions).otherwise(ENTITIES))
    between = F.split(body, F.col("_pattern"), -1)
    draw = lambda identity: F.lit(0) if draws is None else F.coalesce(F.element_at(draws, identity), F.lit(0))
    name = lambda n: _let(_digest(n, key, draw(n)), lambda digest: _made_name(n, digest, draw(n)))
    own = lambda e: F.filter("_people", lambda p: p["word"] == e)
    made = F.transform(
        F.regexp_extract_all(body, F.col("_pattern"), F.lit(0)),
        lambda e: F.when(F.exists("_people", lambda p: p["word"] == e), name(own(e)[0]["identity"])).otherwise(surrogate(e, key, draws)),
    )
    joined = F.array_join(F.zip_with(between, made, lambda part, new: F.concat(part, F.coalesce(new, F.lit("")))), "")
    new = F.when(has, joined).otherwise(body)
    return rows.select(*(new.alias(text) if c == f"`{text}`" else F.col(c) for c in names))
