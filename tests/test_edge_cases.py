"""Hand-made inputs pinning the semantics of thresholds, ties, parsing and nulls."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstats.functions import labels
from reelstats.functions.titles import extract_year, split_genres, strip_year
from reelstats.plans import contrasts, counts, rankings, relations, reports, shares
from tests.tables import make_tables, user


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_first_support_threshold_is_per_movie_on_raw_rows(spark):
    # Movie 10 has four ratings, movie 20 five; nothing else is needed.
    ratings = [(u, 10, 4) for u in range(1, 5)] + [(u, 20, 3) for u in range(1, 6)]
    t = make_tables(
        spark,
        ratings,
        [user(u) for u in range(1, 6)],
        [(10, "Four (1990)", "Drama"), (20, "Five (1991)", "Drama")],
    )
    assert sorted(r.movie_id for r in relations.ratings_supported(t).collect()) == [20] * 5
    assert sorted(collect(shares.most_rated_movies(t))) == [("Five", 1991, 5), ("Four", 1990, 4)]
    assert collect(shares.most_rated_movies_min5(t)) == [("Five", 1991, 5)]


def test_support_counts_unknown_raters_but_segments_do_not(spark):
    # User 5 has an occupation code with no label: the movie is supported, but
    # only four rows join, too few for the occupation group.
    ratings = [(u, 10, 5) for u in range(1, 6)]
    users = [user(u) for u in range(1, 5)] + [user(5, occupation_id=99)]
    t = make_tables(spark, ratings, users, [(10, "Only (1990)", "Drama")])
    assert relations.ratings_supported(t).count() == 5
    assert relations.ratings_users(t).count() == 4
    assert rankings.top10_movies_by_occupation(t).count() == 0


def test_null_user_rows_do_not_count_towards_support(spark):
    ratings = [(u, 10, 4) for u in range(1, 5)] + [(None, 10, 4)]
    t = make_tables(spark, ratings, [user(u) for u in range(1, 5)], [(10, "A (1990)", "Drama")])
    assert relations.ratings_supported(t).count() == 0


def test_null_movie_ids_form_one_supported_group(spark):
    ratings = [(u, None, 2) for u in range(1, 6)]
    t = make_tables(spark, ratings, [user(u, age=18) for u in range(1, 6)], [])
    assert relations.ratings_supported(t).count() == 5
    assert collect(rankings.avg_rating_by_age(t)) == [(18, 2.0)]


def test_ties_are_cut_by_title_then_year_under_any_partitioning(spark):
    # Eleven movies with the same mean for one occupation: the first ten by title.
    ratings = [(u, m, 4) for m in range(1, 12) for u in range(1, 6)]
    movies = [(m, f"Title {m:02d} (2000)", "Drama") for m in range(1, 12)]
    t = make_tables(spark, ratings, [user(u) for u in range(1, 6)], movies)
    expected = [("other", f"Title {m:02d}", 2000, 4.0) for m in range(1, 11)]
    assert sorted(collect(rankings.top10_movies_by_occupation(t))) == expected
    shuffled = t.__class__(
        ratings=t.ratings.repartition(7, "user_id"), users=t.users.repartition(3), movies=t.movies.repartition(5),
        occupations=t.occupations,
    )
    assert sorted(collect(rankings.top10_movies_by_occupation(shuffled))) == expected


def test_one_movie_can_fill_several_genre_places(spark):
    ratings = [(u, 1, 5) for u in range(1, 6)] + [(u, 2, 3) for u in range(1, 6)]
    movies = [(1, "Best (1999)", "Drama|Comedy|Horror"), (2, "Other (1999)", "Drama|Comedy|Horror")]
    t = make_tables(spark, ratings, [user(u) for u in range(1, 6)], movies)
    top = collect(rankings.top5_movie_genres_by_occupation(t))
    assert [r[1] for r in top].count(1) == 3
    assert len(top) == 5


def test_best_gender_needs_five_rows_and_diff_is_zero_alone(spark):
    # Five men rate 2, four women rate 5: only the men's group qualifies.
    ratings = [(u, 1, 2) for u in range(1, 6)] + [(u, 1, 5) for u in range(6, 10)]
    users = [user(u, gender="M") for u in range(1, 6)] + [user(u, gender="F") for u in range(6, 10)]
    t = make_tables(spark, ratings, users, [(1, "Film (1990)", "Drama")])
    assert collect(rankings.best_gender_per_movie(t)) == [("Film", 1990, "M", 2.0, 0.0)]


def test_best_gender_diff_is_best_minus_worst(spark):
    ratings = [(u, 1, 2) for u in range(1, 6)] + [(u, 1, 5) for u in range(6, 11)]
    users = [user(u, gender="M") for u in range(1, 6)] + [user(u, gender="F") for u in range(6, 11)]
    t = make_tables(spark, ratings, users, [(1, "Film (1990)", "Drama")])
    assert collect(rankings.best_gender_per_movie(t)) == [("Film", 1990, "F", 5.0, 3.0)]


def test_young_cohort_is_age_code_18_or_less(spark):
    young = [(u, 1, 5) for u in range(1, 6)]
    older = [(u, 1, 3) for u in range(6, 11)]
    users = [user(u, age=1 if u < 3 else 18) for u in range(1, 6)] + [user(u, age=25) for u in range(6, 11)]
    t = make_tables(spark, young + older, users, [(1, "Film (1990)", "Drama")])
    assert collect(contrasts.age_contrast_top5(t)) == [("Film", 1990, 5.0, 3.0)]


def test_equal_cohort_means_are_left_out(spark):
    ratings = [(u, 1, 4) for u in range(1, 11)]
    users = [user(u, age=18) for u in range(1, 6)] + [user(u, age=35) for u in range(6, 11)]
    t = make_tables(spark, ratings, users, [(1, "Film (1990)", "Drama")])
    assert contrasts.age_contrast_top5(t).count() == 0


def test_pooling_by_title_joins_remakes_with_the_same_year(spark):
    # Two ids share title and year; each has three young and three older raters.
    ratings = []
    for movie in (1, 2):
        ratings += [(u, movie, 5) for u in range(1, 4)] + [(u, movie, 2) for u in range(4, 7)]
    users = [user(u, age=18) for u in range(1, 4)] + [user(u, age=45) for u in range(4, 7)]
    movies = [(1, "Twin (1980)", "Drama"), (2, "Twin (1980)", "Drama")]
    t = make_tables(spark, ratings, users, movies)
    assert contrasts.age_contrast_top5(t).count() == 0
    assert collect(contrasts.age_contrast_by_title_top5(t)) == [("Twin", 1980, 5.0, 2.0)]


def test_movie_without_year_is_kept_by_id_and_dropped_by_title(spark):
    ratings = [(u, 1, 5) for u in range(1, 6)] + [(u, 1, 1) for u in range(6, 11)]
    users = [user(u, age=1) for u in range(1, 6)] + [user(u, age=50) for u in range(6, 11)]
    t = make_tables(spark, ratings, users, [(1, "No Year", "Drama")])
    assert collect(contrasts.age_contrast_top5(t)) == [("No Year", None, 5.0, 1.0)]
    assert contrasts.age_contrast_by_title_top5(t).count() == 0


def test_title_and_year_parsing(spark):
    titles = [
        ("Harbor, The (Le Port) (1987)",),
        ("Harbor(1987)",),
        ("Harbor",),
        ("Harbor (1987) ",),
        ("Huge (99999999999)",),
        (None,),
    ]
    df = spark.createDataFrame(titles, "raw_title string")
    got = collect(df.select(strip_year("raw_title"), extract_year("raw_title")))
    assert got == [
        ("Harbor, The (Le Port)", 1987),
        ("Harbor(1987)", 1987),
        ("Harbor", None),
        ("Harbor (1987) ", None),
        ("Huge", None),
        (None, None),
    ]


def test_genre_splitting_and_exploding(spark):
    movies = [
        (1, "A (2000)", "Drama||Comedy"),
        (2, "B (2000)", ""),
        (3, "C (2000)", None),
        (4, "D (2000)", "Drama|Drama|"),
        (5, "E (2000)", "|"),
    ]
    t = make_tables(spark, movies=movies)
    genres = sorted(collect(relations.movie_genres(t).select("movie_id", "genre")), key=str)
    assert genres == sorted([(1, "Drama"), (1, "Comedy"), (3, None), (4, "Drama"), (4, "Drama")], key=str)
    lists = dict(collect(relations.movies_parsed(t).select("movie_id", "genres")))
    assert lists == {1: ["Drama", "Comedy"], 2: [], 3: None, 4: ["Drama", "Drama"], 5: []}
    df = spark.createDataFrame([("a|b",)], "g string")
    assert df.select(split_genres("g")).first()[0] == ["a", "b"]


def test_null_rating_counts_for_the_group_but_not_the_mean(spark):
    ratings = [(1, 1, 5), (2, 1, 4), (3, 1, 3), (4, 1, 2), (5, 1, None)]
    t = make_tables(spark, ratings, [user(u) for u in range(1, 6)], [(1, "Film (1990)", "Drama")])
    assert collect(rankings.top10_movies_by_occupation(t)) == [("other", "Film", 1990, 3.5)]


def test_group_of_only_null_ratings_ranks_last(spark):
    ratings = [(u, 1, None) for u in range(1, 6)] + [(u, 2, 1) for u in range(1, 6)]
    movies = [(1, "Blank (1990)", "Drama"), (2, "Low (1990)", "Drama")]
    t = make_tables(spark, ratings, [user(u) for u in range(1, 6)], movies)
    assert collect(rankings.top10_movies_by_occupation(t)) == [
        ("other", "Low", 1990, 1.0),
        ("other", "Blank", 1990, None),
    ]


def test_share_labels_round_half_up(spark):
    users = [user(1, gender="F")] + [user(u, gender="M") for u in range(2, 17)]
    t = make_tables(spark, users=users)
    got = {r.gender: (r.percentage, r.pct_label) for r in reports.report_users_gender(t).collect()}
    assert got == {"Female": (6.25, "6.3%"), "Male": (93.75, "93.8%")}


def test_labels_follow_the_code_not_the_position(spark):
    users = [user(1, gender="F", age=56), user(2, gender="F", age=1), user(3, gender="M", age=56),
             user(4, gender="f", age=None), user(5, gender="F ", age=30)]
    t = make_tables(spark, users=users)
    ages = collect(reports.report_users_age(t).select("age_range", "count"))
    assert ages == [(None, 1), ("Under 18", 1), (None, 1), ("56+", 2)]
    genders = sorted(collect(reports.report_users_gender(t).select("gender", "count")), key=str)
    assert genders == sorted([("Female", 2), ("Male", 1), (None, 1), (None, 1)], key=str)


def test_labels_with_a_missing_part_are_null(spark):
    users = [user(1, gender=None, occupation_id=3), user(2, gender="M", occupation_id=None)]
    t = make_tables(spark, users=users)
    assert sorted(collect(reports.report_users_occupation_gender(t)), key=str) == [(None, 1), (None, 1)]


def test_counts_come_back_in_descending_order(spark):
    users = [user(1, occupation_id=1)] + [user(u, occupation_id=2) for u in range(2, 5)] + [user(9, occupation_id=0)]
    t = make_tables(spark, users=users)
    got = collect(counts.users_by_occupation(t))
    assert got[0] == ("artist", 3)
    assert sorted(got[1:]) == [("academic/educator", 1), ("other", 1)]


def test_ratings_of_uncatalogued_movies_count_only_where_movies_are_not_joined(spark):
    ratings = [(u, 77, 3) for u in range(1, 6)]
    t = make_tables(spark, ratings, [user(u, age=35) for u in range(1, 6)], [(1, "Other (1990)", "Drama")])
    assert collect(rankings.avg_rating_by_age(t)) == [(35, 3.0)]
    assert collect(shares.vote_share_age(t)) == [(35, 1.0)]
    assert rankings.top10_movies_by_occupation(t).count() == 0
    assert shares.most_rated_movies(t).count() == 0


def test_catalogue_counts_keep_null_keys_and_drop_unknown_occupations(spark):
    users = [user(1, gender=None, age=None, occupation_id=None), user(2, occupation_id=99), user(3, occupation_id=2)]
    movies = [(1, "A", None), (2, "B (1990)", "Drama|Comedy")]
    t = make_tables(spark, users=users, movies=movies)
    rows = set(collect(counts.catalogue_counts(t)))
    assert ("users_by_occupation", "artist", None, 1) in rows
    assert not any(r[0] == "users_by_occupation" and r[1] is None for r in rows)
    assert ("users_by_age", None, None, 1) in rows
    assert ("users_by_gender", None, None, 1) in rows
    assert ("users_by_occupation_gender", None, None, 1) in rows
    assert ("users_by_occupation_gender", "99", "M", 1) in rows
    assert ("movies_by_year", None, None, 1) in rows
    assert ("movies_by_genre", None, None, 1) in rows
    assert ("movies_by_year_genre", None, None, 1) in rows
    assert ("movies_by_year_genre", "1990", "Comedy", 1) in rows


def test_count_invariants_hold_on_the_tables(spark, data_root):
    from reelstats.tables import RatingTables

    t = RatingTables.load(spark, f"{data_root}/sf0.01")
    total = t.users.count()
    for query in (counts.users_by_age, counts.users_by_gender, counts.users_by_occupation_gender):
        assert query(t).agg(F.sum("count")).first()[0] == total
    genre_total = counts.movies_by_genre(t).agg(F.sum("count")).first()[0]
    assert counts.movies_by_year_genre(t).agg(F.sum("count")).first()[0] == genre_total
    share_sum = shares.vote_share_occupation(t).agg(F.sum("vote_proportion")).first()[0]
    assert abs(share_sum - 1.0) < 1e-5
    assert rankings.best_gender_per_movie(t).where(F.col("diff") < 0).count() == 0


def test_genre_gender_contrast_needs_both_cohorts_and_a_strict_gap(spark):
    # Drama: women 5, men 3 (gap 2). Comedy: equal means, left out.
    # Horror: only four men, too few. Lower-case "f" is neither cohort.
    women, men = range(1, 6), range(6, 11)
    ratings = [(u, 10, 5) for u in women] + [(u, 10, 3) for u in men]
    ratings += [(u, 20, 4) for u in [*women, *men]]
    ratings += [(u, 30, 5) for u in women] + [(u, 30, 1) for u in range(6, 10)] + [(11, 30, 1)]
    users = [user(u, gender="F") for u in women] + [user(u, gender="M") for u in men] + [user(11, gender="f")]
    movies = [(10, "D (1990)", "Drama"), (20, "C (1990)", "Comedy"), (30, "H (1990)", "Horror")]
    t = make_tables(spark, ratings, users, movies)
    assert collect(contrasts.genre_gender_contrast_top5(t)) == [("Drama", 5.0, 3.0, 2.0)]


def test_postal_regions_from_codes_as_typed(spark):
    # Made-up postal codes covering each shape the users table may hold.
    codes = ["02139", "94110-1234", "9411", "K1A0B1", "", "  ", None, "12345\n"]
    df = spark.createDataFrame([(c,) for c in codes], "zip_code string")
    got = [r[0] for r in df.select(labels.postal_region("zip_code")).collect()]
    assert got == ["0", "9", "other", "other", "unknown", "unknown", "unknown", "other"]


def test_zip_region_shares_add_up_over_supported_votes(spark):
    ratings = [(u, 10, 4) for u in range(1, 6)] + [(1, 20, 3)]
    users = [user(1, zip_code="02139"), user(2, zip_code="02139-0001"), user(3, zip_code="94110")]
    users += [user(4, zip_code=None), user(5, zip_code="K1A0B1")]
    t = make_tables(spark, ratings, users, [(10, "A (1990)", "Drama"), (20, "B (1991)", "Drama")])
    rows = [(r.region, r.votes) for r in shares.zip_region_vote_share(t).collect()]
    assert rows == [("0", 2), ("9", 1), ("other", 1), ("unknown", 1)]


def test_occupation_genre_affinity_compares_with_everyone(spark):
    # Occupation 0 ("other") votes 5 Drama; occupation 2 ("artist") votes 5 Drama and 10 Comedy.
    ratings = [(u, 10, 4) for u in range(1, 6)] + [(u, 10, 4) for u in range(6, 11)]
    ratings += [(u, 20, 3) for u in range(6, 11)] + [(u, 30, 3) for u in range(6, 11)]
    users = [user(u) for u in range(1, 6)] + [user(u, occupation_id=2) for u in range(6, 11)]
    movies = [(10, "D (1990)", "Drama"), (20, "C (1991)", "Comedy"), (30, "E (1992)", "Comedy")]
    t = make_tables(spark, ratings, users, movies)
    rows = [(r.occupation, r.genre, r.votes, r.lift) for r in shares.occupation_genre_affinity(t).collect()]
    # Overall: Drama 10 of 20 votes, Comedy 10 of 20.
    assert rows == [
        ("artist", "Comedy", 10, (10 / 15) / 0.5),
        ("artist", "Drama", 5, (5 / 15) / 0.5),
        ("other", "Drama", 5, 1.0 / 0.5),
    ]
