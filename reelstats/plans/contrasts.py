"""Cohort contrasts: movies one audience rates above another.

Each contrast is one conditional aggregation over the pre-aggregated
segment statistics, a strict comparison of the two cohort means and a
global top-k (`TakeOrderedAndProject`, a bounded heap per task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.contrast import cohort_contrast
from reelstats.operators.ranking import asc_first
from reelstats.plans.relations import MIN_GROUP_SUPPORT, RELATIONS_SQL, genre_stats, segment_stats, titled_stats
from reelstats.tables import RatingTables, reads_tables

# The young cohort: age codes up to 18 (under 18, and 18-24).
YOUNG_MAX_AGE = 18
STUDENTS = "college/grad student"
ACADEMICS = "academic/educator"
# Gender codes as stored; other spellings belong to neither cohort.
FEMALE, MALE = "F", "M"


def age_contrast(t: RatingTables, by_title: bool = False) -> DataFrame:
    """Movies (or titles) the young cohort rates strictly above older raters.

    Columns: `title, year, rating_below_18, rating_above_18`.  A null age is
    in neither cohort.  With `by_title`, ids sharing title and year pool and
    entries without title or year drop out.
    """
    stats = titled_stats(segment_stats(t, ["age"]), t)
    keys = ["movie_id", "title", "year"]
    if by_title:
        stats = stats.where(F.col("title").isNotNull() & F.col("year").isNotNull())
        keys = ["title", "year"]
    young = F.col("age") <= YOUNG_MAX_AGE
    older = F.col("age") > YOUNG_MAX_AGE
    contrast = cohort_contrast(stats, keys, young, older, "rating_below_18", "rating_above_18", MIN_GROUP_SUPPORT)
    return contrast.select("title", "year", "rating_below_18", "rating_above_18")


def student_contrast(t: RatingTables) -> DataFrame:
    """Movies students rate strictly above academics and educators."""
    stats = titled_stats(segment_stats(t, ["occupation"]), t)
    students = F.col("occupation") == STUDENTS
    academics = F.col("occupation") == ACADEMICS
    contrast = cohort_contrast(
        stats, ["movie_id", "title", "year"], students, academics, "students_rating", "academics_rating",
        MIN_GROUP_SUPPORT,
    )
    return contrast.select("title", "year", "students_rating", "academics_rating")


@reads_tables
def age_contrast_top5(t: RatingTables, k: int = 5) -> DataFrame:
    """Young favourites that older raters like least, the lowest older mean first."""
    return age_contrast(t).orderBy(
        F.asc("rating_above_18"), F.desc("rating_below_18"), asc_first("title"), asc_first("year")
    ).limit(k)


@reads_tables
def young_favourites_top5(t: RatingTables, k: int = 5) -> DataFrame:
    """Movies the young cohort rates above older raters, their highest mean first."""
    return age_contrast(t).orderBy(
        F.desc("rating_below_18"), F.asc("rating_above_18"), asc_first("title"), asc_first("year")
    ).limit(k)


@reads_tables
def student_educator_contrast_top5(t: RatingTables, k: int = 5) -> DataFrame:
    """Student favourites that educators like least, the lowest educator mean first."""
    return student_contrast(t).orderBy(
        F.asc("academics_rating"), F.desc("students_rating"), asc_first("title"), asc_first("year")
    ).limit(k)


@reads_tables
def student_favourites_top5(t: RatingTables, k: int = 5) -> DataFrame:
    """Movies students rate above educators, the students' highest mean first."""
    return student_contrast(t).orderBy(
        F.desc("students_rating"), F.asc("academics_rating"), asc_first("title"), asc_first("year")
    ).limit(k)


@reads_tables
def age_contrast_by_title_top5(t: RatingTables, k: int = 5) -> DataFrame:
    """`age_contrast_top5` with movies identified by title and year."""
    return age_contrast(t, by_title=True).orderBy(
        F.asc("rating_above_18"), F.desc("rating_below_18"), asc_first("title"), asc_first("year")
    ).limit(k)


@reads_tables
def genre_gender_contrast_top5(t: RatingTables, k: int = 5) -> DataFrame:
    """The genres women rate furthest above men, the widest gap first.

    Over supported ratings, each counting once per genre piece of its movie.
    Both cohorts need five rows in the genre and women's mean must be
    strictly higher.  Columns: `genre, female_rating, male_rating,
    rating_gap`; ties go to the genre name, a null genre first.  The genre
    spread acts on per-(gender, movie) statistics, never on rating rows.
    """
    stats = genre_stats(segment_stats(t, ["gender"]), t, ["genre", "gender"])
    contrast = cohort_contrast(
        stats, ["genre"], F.col("gender") == FEMALE, F.col("gender") == MALE, "female_rating", "male_rating",
        MIN_GROUP_SUPPORT,
    )
    gap = (F.col("female_rating") - F.col("male_rating")).alias("rating_gap")
    return contrast.select("genre", "female_rating", "male_rating", gap).orderBy(
        F.desc("rating_gap"), asc_first("genre")
    ).limit(k)


# DuckDB texts: two filtered aggregates joined, as in a plain SQL report.
_MEAN = "sum(rating)::DOUBLE / count(rating)"

_AGE_COHORTS_SQL = RELATIONS_SQL + f"""
, young AS (SELECT movie_id, {_MEAN} AS m FROM ratings_full WHERE age <= 18
            GROUP BY movie_id HAVING count(*) >= 5),
older AS (SELECT movie_id, {_MEAN} AS m FROM ratings_full WHERE age > 18
          GROUP BY movie_id HAVING count(*) >= 5),
c AS (SELECT p.title, p.year, y.m AS rating_below_18, o.m AS rating_above_18
      FROM young y JOIN older o ON y.movie_id = o.movie_id
      JOIN movies_parsed p ON p.movie_id = y.movie_id
      WHERE o.m < y.m)
"""

AGE_CONTRAST_TOP5_SQL = _AGE_COHORTS_SQL + """
SELECT * FROM c ORDER BY rating_above_18 ASC, rating_below_18 DESC, title ASC NULLS FIRST, year ASC NULLS FIRST
LIMIT 5
"""

YOUNG_FAVOURITES_TOP5_SQL = _AGE_COHORTS_SQL + """
SELECT * FROM c ORDER BY rating_below_18 DESC, rating_above_18 ASC, title ASC NULLS FIRST, year ASC NULLS FIRST
LIMIT 5
"""

_STUDENT_COHORTS_SQL = RELATIONS_SQL + f"""
, students AS (SELECT movie_id, {_MEAN} AS m FROM ratings_full WHERE occupation = 'college/grad student'
               GROUP BY movie_id HAVING count(*) >= 5),
academics AS (SELECT movie_id, {_MEAN} AS m FROM ratings_full WHERE occupation = 'academic/educator'
              GROUP BY movie_id HAVING count(*) >= 5),
c AS (SELECT p.title, p.year, s.m AS students_rating, a.m AS academics_rating
      FROM students s JOIN academics a ON s.movie_id = a.movie_id
      JOIN movies_parsed p ON p.movie_id = s.movie_id
      WHERE a.m < s.m)
"""

STUDENT_EDUCATOR_CONTRAST_TOP5_SQL = _STUDENT_COHORTS_SQL + """
SELECT * FROM c ORDER BY academics_rating ASC, students_rating DESC, title ASC NULLS FIRST, year ASC NULLS FIRST
LIMIT 5
"""

STUDENT_FAVOURITES_TOP5_SQL = _STUDENT_COHORTS_SQL + """
SELECT * FROM c ORDER BY students_rating DESC, academics_rating ASC, title ASC NULLS FIRST, year ASC NULLS FIRST
LIMIT 5
"""

AGE_CONTRAST_BY_TITLE_TOP5_SQL = RELATIONS_SQL + f"""
, young AS (SELECT title, year, {_MEAN} AS m FROM ratings_full
            WHERE age <= 18 AND title IS NOT NULL AND year IS NOT NULL
            GROUP BY title, year HAVING count(*) >= 5),
older AS (SELECT title, year, {_MEAN} AS m FROM ratings_full
          WHERE age > 18 AND title IS NOT NULL AND year IS NOT NULL
          GROUP BY title, year HAVING count(*) >= 5)
SELECT y.title, y.year, y.m AS rating_below_18, o.m AS rating_above_18
FROM young y JOIN older o ON y.title = o.title AND y.year = o.year
WHERE o.m < y.m
ORDER BY rating_above_18 ASC, rating_below_18 DESC, title ASC NULLS FIRST, year ASC NULLS FIRST
LIMIT 5
"""

GENRE_GENDER_CONTRAST_TOP5_SQL = RELATIONS_SQL + f"""
, f AS (SELECT genre, {_MEAN} AS m FROM ratings_genres WHERE gender = 'F' GROUP BY genre HAVING count(*) >= 5),
m AS (SELECT genre, {_MEAN} AS m FROM ratings_genres WHERE gender = 'M' GROUP BY genre HAVING count(*) >= 5)
SELECT f.genre, f.m AS female_rating, m.m AS male_rating, f.m - m.m AS rating_gap
FROM f JOIN m ON f.genre IS NOT DISTINCT FROM m.genre WHERE m.m < f.m
ORDER BY rating_gap DESC, f.genre ASC NULLS FIRST LIMIT 5
"""
