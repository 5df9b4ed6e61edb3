"""Releasing users and their ratings to outsiders without telling who they are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.tables import USERS_SCHEMA, read_table
from reelstats.workspace import new_output_dir

#: Users who must share a released profile.
SHARED_BY = 10
PROFILE = ["gender", "age", "occupation_id", "zip_code"]
#: What a released profile shows, finest first: columns, and how many characters of the postal code.
LEVELS = [
    (["gender", "age", "occupation_id", "zip_code"], None),
    (["gender", "age", "occupation_id", "zip_code"], 3),
    (["gender", "age", "occupation_id"], None),
    (["gender", "age"], None),
    (["gender"], None),
    ([], None),
]


def _shown(columns: list[str], characters: int | None):
    """The profile with only `columns`; the others are null."""
    values = {name: F.col(f"profile.{name}") for name in columns}
    if characters and "zip_code" in values:
        values["zip_code"] = F.substring(values["zip_code"], 1, characters)
    hidden = lambda name: F.lit(None).cast(USERS_SCHEMA[name].dataType)
    return F.struct(*(values.get(name, hidden(name)).alias(name) for name in PROFILE))


def coarsened_profiles(users: DataFrame, k: int = SHARED_BY) -> DataFrame:
    """(profile, level, shown): for each profile of `users` the finest level at which at least `k` users look alike.

    At each level, only users left over by the finer ones count.  Users left
    after the last have no row.  Profiles are counted first, so the levels go
    through distinct profiles and not through users.
    """
    left = users.groupBy(F.struct(*PROFILE).alias("profile")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    found = []
    for level, (columns, characters) in enumerate(LEVELS, 1):
        seen = left.withColumn("shown", _shown(columns, characters))
        enough = seen.groupBy("shown").agg((F.sum("n") >= k).alias("enough")).where("enough")
        # Structs are equal if their fields are, and a null field equals a null one.
        seen = seen.join(enough, "shown", "left").checkpoint()
        found.append(seen.where("enough").select("profile", F.lit(level).alias("level"), "shown"))
        left = seen.where("enough is null").select("profile", "n")
    return reduce(DataFrame.unionByName, found)


def release_anonymously(users: DataFrame, ratings: DataFrame, out_dir: str, k: int = SHARED_BY) -> DataFrame:
    """Write `users` and `ratings` for outsiders to `out_dir`; returns the released groups with their users and ratings.

    `<out_dir>/users.parquet` has a random `release_id` per user, the level and
    the coarse profile, which at least `k` users share.  Users who would need
    less than an empty profile are withheld, with their ratings.
    `<out_dir>/ratings.parquet` has the ratings under the new ids, without
    times, by which an outsider could recognise them.

    New ids have to be the same in both tables even if Spark runs a task again,
    so they are written down first.  This list, the only link between old and
    new ids, is kept outside `out_dir` and removed at the end.
    """
    spark = users.sparkSession
    key_dir = new_output_dir(spark, "release-ids")
    named = users.select("user_id", F.struct(*PROFILE).alias("profile")).join(coarsened_profiles(users, k), "profile")
    try:
        named.select("user_id", F.expr("uuid()").alias("release_id"), "level", "shown").write.parquet(key_dir)
        key = spark.read.parquet(key_dir)
        # Sorted by random ids, rows don't keep the order of the users table.
        key.select("release_id", "level", "shown.*").sort("release_id").write.parquet(f"{out_dir}/users.parquet")
        released = ratings.join(key.select("user_id", "release_id"), "user_id").select("release_id", "movie_id", "rating")
        released.write.parquet(f"{out_dir}/ratings.parquet")
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(key_dir)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    votes = spark.read.parquet(f"{out_dir}/ratings.parquet").groupBy("release_id").agg(F.count(F.lit(1)).alias("n"))
    groups = spark.read.parquet(f"{out_dir}/users.parquet").join(votes, "release_id", "left").groupBy("level", *PROFILE)
    return groups.agg(F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"))


def run_anonymous_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the users and ratings in `data_dir` with profiles that at least ten users share."""
    users, ratings = read_table(spark, data_dir, "users"), read_table(spark, data_dir, "ratings")
    return release_anonymously(users, ratings, new_output_dir(spark, "anonymous_release"))
