"""Find credentials, and tell live-looking ones from widely copied examples.

Patterns give candidate spans. All candidate values of the corpus are then
counted by the distinct repositories and owners that hold them. A value that many
owners hold is an example from documentation; one that a single owner holds looks
live. Opaque strings without any keyword are too common to report by their form
alone, so they are added only where that count marks them as one owner's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regresskit.llm.rows import text_of
from regresskit.session import materialize

#: Kind: pattern, the group that holds the secret, and the length it must have.
#: Too short matches are dropped afterwards, as a match also uses up its text.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "opaque": (r"[A-Za-z0-9+/_-]{24,}", 0, 24),
}
BASE = ("assign", "access", "hex")
#: An opaque string must hold each of these.
MIXED = ("[0-9]", "[a-z]", "[A-Z]")
#: A value held by so many owners is an example.
EXAMPLE_OWNERS = 3


def matches(text: Column, kind: str) -> Column:
    """Array of (kind, gap, hit, value): each match with the length of the text between it and the one before."""
    pattern, group, _ = PATTERNS[kind]
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    zipped = F.transform(
        F.arrays_zip(gaps.alias("gap"), F.transform(hits, F.length).alias("hit"), values.alias("value")),
        lambda m: F.struct(F.lit(kind).alias("kind"), m["gap"].alias("gap"), m["hit"].alias("hit"), m["value"].alias("value")),
    )
    return F.when(text.rlike(pattern), zipped).otherwise(F.array().cast(MATCHES))


MATCHES = "array<struct<kind:string,gap:int,hit:int,value:string>>"


def scan_secrets(
    docs: DataFrame,
    repository: Column | None = None,
    owner: Column | None = None,
    example_owners: int = EXAMPLE_OWNERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per input row with its counts and spans of secrets.

    Columns: doc_id; n_assign, n_access, n_hex; base_sha256, the digest of the
    spans of these kinds; spans, with the owner-specific opaque strings added;
    n_live and n_examples, the secrets held by one owner and by ``example_owners``
    or more; live_repositories, how many repositories hold the most widely copied of
    its live secrets. Spans are ``kind:start:end`` in code points, ordered by start and kind.

    An owner is the document's ``source`` by default, and a repository its source
    and language. Null owners count as one owner. Null and empty texts have no
    spans. Rows that repeat an id are treated one by one. An empty table gives an
    empty result.
    """
    owner = F.col("source") if owner is None else owner
    repository = F.concat_ws("/", "source", "lang") if repository is None else repository
    text = text_of(text_column)
    scanned = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("_row"),
            F.col(f"`{id_column}`").alias("doc_id"),
            F.coalesce(owner.cast("string"), F.lit("")).alias("_owner"),
            F.coalesce(repository.cast("string"), F.lit("")).alias("_repository"),
            *[matches(text, kind).alias(kind) for kind in PATTERNS],
        ),
        "secret-matches",
    )
    before = Window.partitionBy("_row", "kind").orderBy("_at")
    kinds = F.array(*map(F.lit, PATTERNS))
    least = F.create_map(*[F.lit(x) for kind, (_, _, length) in PATTERNS.items() for x in (kind, length)])
    placed = (
        scanned.select("_row", "_owner", "_repository", F.explode(F.array(*PATTERNS)).alias("_matches"))
        .select("_row", "_owner", "_repository", F.posexplode("_matches").alias("_at", "_match"))
        .select("_row", "_owner", "_repository", "_at", "_match.*")
        .withColumn("end", F.sum(F.col("gap") + F.coalesce("hit", F.lit(0))).over(before))
        .filter("hit is not null")
        .withColumn("start", F.col("end") - F.col("hit"))
        .filter(F.length("value") >= least[F.col("kind")])
        .withColumn("_order", F.array_position(kinds, F.col("kind")))
    )
    is_base = F.col("kind") != "opaque"
    in_text = Window.partitionBy("_row").orderBy("start", "_order")
    up_to, after = in_text.rowsBetween(Window.unboundedPreceding, 0), in_text.rowsBetween(0, Window.unboundedFollowing)
    mixed = F.lit(True)
    for characters in MIXED:
        mixed = mixed & F.col("value").rlike(characters)
    free = (
        (F.coalesce(F.max(F.when(is_base, F.col("end"))).over(up_to), F.lit(0)) <= F.col("start"))
        & (F.coalesce(F.min(F.when(is_base, F.col("start"))).over(after), F.col("end")) >= F.col("end"))
    )
    candidates = materialize(
        placed.withColumn("_free", free)
        .filter(is_base | (F.col("_free") & mixed))
        .select("_row", "_owner", "_repository", "start", "_order", "kind", "end", F.sha2("value", 256).alias("_value")),
        "secret-candidates",
    )
    held = (
        candidates.select("_value", "_owner", "_repository")
        .distinct()
        .groupBy("_value", "_owner")
        .agg(F.count(F.lit(1)).alias("_repositories"))
        .groupBy("_value")
        .agg(F.count(F.lit(1)).alias("_owners"), F.sum("_repositories").alias("_repositories"))
    )
    live = F.col("_owners") == 1
    span = F.struct("start", "_order", "end", F.concat_ws(":", "kind", "start", "end").alias("span"))
    found = (
        candidates.join(held, "_value")
        .filter(is_base | live)
        .groupBy("_row")
        .agg(
            *[F.sum((F.col("kind") == kind).cast("long")).alias(f"n_{kind}") for kind in BASE],
            F.sort_array(F.collect_list(span)).alias("_spans"),
            F.sum(live.cast("long")).alias("n_live"),
            F.sum((F.col("_owners") >= example_owners).cast("long")).alias("n_examples"),
            F.max(F.when(live, F.col("_repositories"))).alias("live_repositories"),
        )
    )
    base = F.filter("_spans", lambda s: s["_order"] <= len(BASE))
    counts = [f"n_{kind}" for kind in BASE]
    return (
        scanned.select("_row", "doc_id")
        .join(found, "_row", "left")
        .select(
            "doc_id",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
            F.sha2(F.coalesce(F.array_join(base["span"], ","), F.lit("")), 256).alias("base_sha256"),
            F.coalesce(F.array_join(F.col("_spans.span"), ","), F.lit("")).alias("spans"),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_examples", "live_repositories")],
        )
    )
