"""Catalogue titles that differ only by spelling or word order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.tables import RatingTables, reads_tables

MIN_SIMILARITY = 0.6
# Numbers of 64 bits that mark which pieces a name has.
MARK_WORDS = 4
# Names whose pairs one task looks for.
NAMES_PER_TASK = 1_000


def compared_name(raw_title: Column) -> Column:
    """The title in lower case, without its year and surplus spaces."""
    without_year = F.regexp_replace(F.trim(raw_title), r"\([0-9]+\)$", "")
    return F.trim(F.regexp_replace(F.lower(without_year), " +", " "))


def name_pieces(name: Column) -> Column:
    """The distinct pairs of neighbouring characters in a name's words, each word taken with a space on both sides."""
    pairs = lambda word: F.transform(
        F.sequence(F.lit(1), F.length(word) + 1), lambda i: F.substring(F.concat(F.lit(" "), word, F.lit(" ")), i, F.lit(2))
    )
    return F.array_distinct(F.flatten(F.transform(F.split(name, " "), pairs)))


def _marks(pieces: str) -> list[Column]:
    """`MARK_WORDS` numbers with a bit set for each of the pieces, chosen by hash."""
    bit = f"if(pmod(xxhash64(p), {MARK_WORDS}) = {{}}, shiftleft(1L, cast(pmod(shiftright(xxhash64(p), 8), 64) as int)), 0L)"
    return [F.expr(f"aggregate({pieces}, 0L, (bits, p) -> bits | {bit.format(word)})").alias(f"mark_{word}") for word in range(MARK_WORDS)]


def _candidates(names: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs (id_1, id_2) of `names` (id, pieces) that may be similar enough, all that are and few others.

    Names with n and m pieces, n <= m, must share c of them, which is at least
    min_similarity / (1 + min_similarity) * (n + m).  So with pieces in one order
    for all names, the second piece that they share is among the first n - c + 2 and
    m - c + 2.  Rare pieces come first, and names meet on two of them at once, which
    few other names have.  Two names that meet are dropped at once if too few pieces
    are left to share, or if their marks show too many that only one of them has.
    """
    pieces = names.select("id", F.explode("pieces").alias("piece"))
    frequency = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    ranked = pieces.join(frequency, "piece").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("names", "piece"))).alias("ranked"))
    ranked = ranked.select("id", F.size("ranked").alias("size"), F.col("ranked.piece").alias("ranked"), *_marks("ranked.piece")).checkpoint()
    # Few names can make many pairs, so the work is dealt by the number of names, not by their bytes.
    parts = max(4 * names.sparkSession.sparkContext.defaultParallelism, ranked.count() // NAMES_PER_TASK + 1)

    def keys(side: str, least_share: float) -> DataFrame:
        """A row for every two of a name's first pieces; a partner shares at least `least_share` of all its pieces."""
        first = F.slice("ranked", F.lit(1), F.col("size") - F.ceil(F.col("size") * least_share - 1e-9).cast("int") + 2)
        two = F.flatten(F.transform("first", lambda a, i: F.transform(
            F.slice("first", i + 2, F.size("first")), lambda b, j: F.struct(F.xxhash64(a, b).alias("key"), (i + j + 2).alias("place")))))
        marks = [f"mark_{word}" for word in range(MARK_WORDS)]
        rows = ranked.withColumn("first", first).select("id", "size", *marks, F.inline(two)).repartition(parts, "key")
        return rows.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "size", "place", *marks)))

    shorter, longer = keys("1", 2 * min_similarity / (1 + min_similarity)), keys("2", min_similarity)
    common = F.ceil((F.col("size_1") + F.col("size_2")) * (min_similarity / (1 + min_similarity)) - 1e-9)
    only = lambda one, other: sum(F.bit_count(F.col(f"mark_{w}_{one}").bitwiseAND(F.bitwise_not(f"mark_{w}_{other}"))) for w in range(MARK_WORDS))
    met = shorter.hint("shuffle_hash").join(longer, "key").where(
        ((F.col("size_1") < F.col("size_2")) | (F.col("size_1") == F.col("size_2")) & (F.col("id_1") < F.col("id_2")))
        & (F.least(F.col("size_1") - F.col("place_1"), F.col("size_2") - F.col("place_2")) + 2 >= common)
        & (only("1", "2") <= F.col("size_1") - common) & (only("2", "1") <= F.col("size_2") - common)
    )
    return met.select("id_1", "id_2").distinct()


@reads_tables
def similar_titles(t: RatingTables, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of different names that share at least `min_similarity` of their pieces, and how many entries have each.

    Word order and release years don't count.  `min_similarity` must exceed 0.5.
    """
    if min_similarity <= 0.5:
        raise ValueError("names that share half of their pieces or less can't be found")
    named = t.movies.select(compared_name(F.col("raw_title")).alias("name")).where(F.col("name") != "")
    counted = named.groupBy("name").agg(F.count(F.lit(1)).alias("movies"))
    names = counted.select(F.monotonically_increasing_id().alias("id"), "name", "movies", name_pieces(F.col("name")).alias("pieces")).checkpoint()
    pairs = _candidates(names.select("id", "pieces"), min_similarity)
    for i in (1, 2):
        pairs = pairs.join(names.select(*(F.col(c).alias(f"{c}_{i}") for c in names.columns)), f"id_{i}")
    common = F.size(F.array_intersect("pieces_1", "pieces_2"))
    one, other = (F.struct(F.col(f"name_{i}").alias("name"), F.col(f"movies_{i}").alias("movies")) for i in (1, 2))
    compared = pairs.select(
        F.least(one, other).alias("first"), F.greatest(one, other).alias("second"), common.alias("common"), (F.size("pieces_1") + F.size("pieces_2")).alias("both")
    )
    similarity = F.col("common") / (F.col("both") - F.col("common"))
    return compared.where(similarity >= min_similarity).select(
        F.col("first.name").alias("name_1"), F.col("second.name").alias("name_2"), similarity.alias("similarity"),
        F.col("first.movies").alias("movies_1"), F.col("second.movies").alias("movies_2"),
    )


SIMILAR_TITLES_SQL = r"""
WITH n AS (SELECT trim(regexp_replace(lower(regexp_replace(trim(raw_title, ' '), '\([0-9]+\)$', '')), ' +', ' ', 'g'), ' ') AS name
           FROM movies WHERE raw_title IS NOT NULL),
p AS (SELECT name, count(*) AS movies, list_distinct(flatten(list_transform(string_split(name, ' '),
             lambda w: list_transform(range(1, length(w) + 2), lambda i: substring(' ' || w || ' ', i, 2))))) AS pieces
      FROM n WHERE name <> '' GROUP BY name)
SELECT a.name AS name_1, b.name AS name_2,
       len(list_intersect(a.pieces, b.pieces)) / len(list_distinct(a.pieces || b.pieces))::DOUBLE AS similarity,
       a.movies AS movies_1, b.movies AS movies_2
FROM p a JOIN p b ON a.name < b.name
WHERE len(list_intersect(a.pieces, b.pieces)) / len(list_distinct(a.pieces || b.pieces))::DOUBLE >= 0.6
"""
