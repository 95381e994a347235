"""Personal data in texts: direct identifiers, and terms that give them away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.components import connected_components
from cabmeter.llm.tables import keyed_rows, read_table, row_key, staged

#: Kinds of identifiers in the order in which ties are reported.
KINDS = ("email", "ip", "card", "phone")
# Possessive repeats match the same text as greedy ones here, without a deep stack.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this character holds none of the kind.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
#: Share of an entity's information that a term may disclose, and by how many
#: standard errors the estimate must be sure of it.
MAX_DISCLOSURE = 0.95
STANDARD_ERRORS = 1.0
#: Characters on each side of an identifier that tell copies from new mentions.
PASSAGE_CHARS = 500
#: Passages that agree on all least hashes of a band are copies: nearly always if
#: they share 80 % of their word triples, hardly ever below 30 %.
BANDS = 10
BAND_HASHES = 5
WORD = r"[\p{L}\p{N}]+"
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def spans_of(kind: str, text: str) -> str:
    """SQL for the valid matches of one kind in column ``text``, with their offsets.

    The text between matches and the matches themselves alternate, so that their
    lengths add up to the offsets, in code points.
    """
    pattern = PATTERNS[kind].replace("\\", "\\\\")
    check = {
        "email": "true",
        "ip": "m.value rlike '" + IP_PARTS.replace("\\", "\\\\") + "'",
        "card": "length(translate(m.value, ' -', '')) between 12 and 19 and luhn_check(translate(m.value, ' -', ''))",
        "phone": "length(regexp_replace(m.value, '[^0-9]', '')) between 9 and 15",
    }[kind]
    possible = f"contains({text}, '{NEEDS[kind]}')" if NEEDS[kind] else f"{text} rlike '[0-9]'"
    return f"""
        case when {possible} and {text} rlike '{pattern}' then filter(aggregate(
            zip_with(split({text}, '{pattern}', -1), regexp_extract_all({text}, '{pattern}', 0),
                (g, v) -> struct(g as gap, v as value)),
            struct(0 as at, cast(array() as {SPAN}) as found),
            (a, m) -> struct(
                a.at + length(m.gap) + coalesce(length(m.value), 0) as at,
                case when m.value is null then a.found else array_append(a.found, named_struct(
                    'start', a.at + length(m.gap), 'kind', {KINDS.index(kind)},
                    'end', a.at + length(m.gap) + length(m.value), 'value', m.value)) end as found)
        ).found, m -> {check}) else cast(array() as {SPAN}) end"""


def identifiers(docs: DataFrame) -> DataFrame:
    """Texts that hold identifiers: ``doc_id``, ``text`` and ``spans`` by start and kind."""
    all_kinds = ", ".join(spans_of(k, "text") for k in KINDS)
    return docs.select("doc_id", "text").withColumn("spans", F.expr(f"array_sort(concat({all_kinds}))")).where(
        "size(spans) > 0"
    )


def distinct_terms() -> Column:
    """One row for each different word of ``text``, in lower case."""
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    return F.explode(F.array_distinct(F.transform(words, F.lower))).alias("term")


def copied_passages(passages: DataFrame) -> DataFrame:
    """``id`` and ``component`` of every ``passage`` that is nearly the same as another."""
    triples = "transform(sequence(0, greatest(size(words) - 3, 0)), i -> xxhash64(slice(words, i + 1, 3)))"
    least = f"""xxhash64(transform(sequence(0, {BAND_HASHES - 1}), r ->
        array_min(transform(triples, t -> xxhash64(t, band * {BAND_HASHES} + r)))))"""
    bands = (
        passages.select("id", F.regexp_extract_all(F.lower("passage"), F.lit(WORD), F.lit(0)).alias("words"))
        .select("id", F.expr(triples).alias("triples"))
        .select("id", "triples", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
        .select("id", "band", F.expr(least).alias("key"))
    )
    bands = staged(bands, "passage-bands")
    shared = bands.groupBy("band", "key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return connected_components(bands.join(shared, ["band", "key"]).select(F.col("id").alias("a"), F.col("first").alias("b")))


def independent_mentions(found: DataFrame) -> DataFrame:
    """Texts that mention an identifier which others mention too, and what they copy.

    Copied texts and passages say nothing new, so mentions whose long passages are
    near duplicates share their ``origin``.  A fixed signature below different
    letters is no copy.  Returns ``value``, ``doc_id`` and ``origin``.
    """
    passage = F.expr(f"""substring(text, greatest(1, s.start + 1 - {PASSAGE_CHARS}),
        s.end - s.start + least(s.start, {PASSAGE_CHARS}) + {PASSAGE_CHARS})""")
    mentions = found.select("doc_id", F.explode("spans").alias("s"), "text").select(
        F.col("s.value").alias("value"), "doc_id", F.col("s.start").alias("start"), passage.alias("passage")
    ).groupBy("value", "doc_id").agg(F.min_by("passage", "start").alias("passage"))
    mentions = staged(mentions.withColumn("id", F.xxhash64("passage")), "mentions")
    repeated = mentions.groupBy("value").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("value")
    mentions = staged(mentions.join(repeated, "value"), "repeated-mentions")
    origins = copied_passages(mentions.select("id", "passage").dropDuplicates(["id"]))
    return mentions.join(origins, "id", "left").select("value", "doc_id", F.coalesce("component", "id").alias("origin"))


def disclosing_terms(docs: DataFrame, found: DataFrame, max_disclosure: float, standard_errors: float) -> DataFrame:
    """Terms that reveal an identifier to readers who know the corpus.

    An identifier ``c`` carries ``-log2 p(c)`` bits.  A term ``t`` discloses
    ``log2 p(c|t)/p(c)`` of them, estimated from how often both occur in one
    text, where copies count once.  For ``p(c|t)`` the lower end of its Wilson
    interval is taken, so that few texts are enough only if they leave little
    doubt; a single one never is.  Returns each ``term`` once.
    """
    mentions = staged(independent_mentions(found), "independent-mentions")
    often = mentions.groupBy("value").agg(F.count_distinct("origin").alias("mentions")).where("mentions > 1")
    often = staged(often, "repeated-identifiers")
    together = (
        mentions.join(often.select("value"), "value").join(found.select("doc_id", "text"), "doc_id")
        .select("value", "origin", distinct_terms()).groupBy("value", "term")
        .agg(F.count_distinct("origin").alias("known"), F.count("*").alias("held")).where("known > 1")
    )
    together = staged(together, "terms-beside-identifiers")
    overall = docs.select(distinct_terms()).groupBy("term").agg(F.count("*").alias("texts"))
    total = docs.agg(F.count("*").alias("total"))
    n, z2 = F.col("known") + F.greatest(F.col("texts") - F.col("held"), F.lit(0)), standard_errors**2
    p = F.col("known") / n
    sure = (p + z2 / (2 * n) - standard_errors * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))) / (1 + z2 / n)
    share = 1 - F.log2(sure) / F.log2(F.col("mentions") / F.col("total"))
    return (
        together.join(overall, "term").join(often, "value").crossJoin(F.broadcast(total))
        .where((F.col("mentions") < F.col("total")) & (share >= max_disclosure)).select("term").distinct()
    )


def find_personal_data(
    docs: DataFrame, max_disclosure: float = MAX_DISCLOSURE, standard_errors: float = STANDARD_ERRORS
) -> DataFrame:
    """Spans of identifiers, and of terms that disclose one.

    Terms are marked in every text, as they also give a person away where the
    identifier is missing.  Returns the texts that hold any: ``doc_id``, ``text``,
    ``spans`` and ``terms``, arrays of start, kind, end (code points, end exclusive)
    and value.  Other texts are absent.  Repeated rows are returned once; different
    texts need different ``doc_id``, which may be of any type but not null.
    """
    found = staged(identifiers(docs), "identifiers")
    telling = staged(disclosing_terms(docs, found, max_disclosure, standard_errors), "disclosing-terms")
    wanted = docs.select("doc_id", distinct_terms()).join(telling, "term").groupBy("doc_id").agg(
        F.collect_set("term").alias("wanted")
    )
    place = f"""aggregate(parts, struct(0 as at, cast(array() as {SPAN}) as found), (a, w) -> struct(
        a.at + length(w) as at,
        case when array_contains(wanted, lower(w)) then array_append(a.found, named_struct(
            'start', a.at, 'kind', {len(KINDS)}, 'end', a.at + length(w), 'value', w)) else a.found end as found)).found"""
    placed = (
        docs.select("doc_id", F.col("text").alias("told")).join(wanted, "doc_id").dropDuplicates(["doc_id"])
        .withColumn("parts", F.regexp_extract_all("told", F.lit(WORD + r"|[^\p{L}\p{N}]+"), F.lit(0)))
        .select("doc_id", "told", F.expr(place).alias("terms"))
    )
    none = f"cast(array() as {SPAN})"
    every = found.dropDuplicates(["doc_id"]).join(placed, "doc_id", "full").select(
        "doc_id", F.coalesce("text", "told").alias("text"),
        F.expr(f"coalesce(spans, {none})").alias("spans"), F.expr(f"coalesce(terms, {none})").alias("terms"),
    )
    apart = "filter(terms, t -> not exists(spans, s -> s.start < t.end and t.start < s.end))"
    return every.withColumn("terms", F.expr(apart))


def sanitise(docs: DataFrame, **settings: float) -> DataFrame:
    """``docs`` with identifiers and disclosing terms taken out of ``text``.

    Identifiers become their kind in brackets.  A disclosing number is
    generalised to its first digit, any other disclosing term is removed.  Other
    texts and columns stay as they are.  Rows may repeat, and ``doc_id`` may be null.
    """
    found = find_personal_data(docs.select(row_key().alias("doc_id"), "text"), **settings)
    merged = f"""aggregate(array_sort(concat(spans, terms)), cast(array() as {SPAN}), (a, s) ->
        case when size(a) > 0 and s.start < element_at(a, -1).end then array_append(slice(a, 1, size(a) - 1), named_struct(
            'start', element_at(a, -1).start, 'kind', element_at(a, -1).kind,
            'end', greatest(element_at(a, -1).end, s.end), 'value', element_at(a, -1).value))
        else array_append(a, s) end)"""
    label = "case s.kind " + " ".join(f"when {i} then '[{k.upper()}]'" for i, k in enumerate(KINDS)) + """
        else case when s.value rlike '^[0-9]+$' then rpad(left(s.value, 1), length(s.value), '0') else '[TERM]' end end"""
    clean = f"""concat(array_join(transform(cuts, (s, i) -> concat(
        substring(text, coalesce(get(cuts, i - 1).end, 0) + 1, s.start - coalesce(get(cuts, i - 1).end, 0)), {label})), ''),
        substring(text, element_at(cuts, -1).end + 1))"""
    clean_texts = found.withColumn("cuts", F.expr(merged)).select(F.col("doc_id").alias("key"), F.expr(clean).alias("clean"))
    return keyed_rows(docs).join(clean_texts, "key", "left").select(*[
        F.coalesce("clean", "row.text").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns
    ])


def personal_data_summary(docs: DataFrame) -> DataFrame:
    """Number and digest of the identifiers of every text, and all spans found.

    Returns per document: ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` (of the identifiers as ``kind:start:end``, comma-joined) and
    ``spans`` (disclosing terms too).  Null and empty texts have none.  Every row is
    read by itself, also where ``doc_id`` is null or repeats.
    """
    docs = docs.select(row_key().alias("doc_id"), "text")
    names = F.array(*[F.lit(k) for k in (*KINDS, "term")])
    listed = lambda c: F.array_join(
        F.transform(c, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
    found = find_personal_data(docs).select(
        "doc_id",
        *[F.expr(f"size(filter(spans, s -> s.kind = {i}))").cast("bigint").alias(f"n_{k}") for i, k in enumerate(KINDS)],
        listed(F.col("spans")).alias("base"),
        listed(F.array_sort(F.concat("spans", "terms"))).alias("spans"),
    )
    return (
        docs.select("doc_id").join(found, "doc_id", "left")
        .fillna(0, [f"n_{k}" for k in KINDS]).fillna("", ["base", "spans"])
        .select("doc_id.doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans")
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all documents of a table folder."""
    return personal_data_summary(read_table(spark, folder, "documents"))
