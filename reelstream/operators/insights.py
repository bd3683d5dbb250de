"""Further rating insights: release years, per-user favourites, the best
movie per genre, most liked and disliked movies, movies a user has not rated,
per-genre summaries and the distribution of rating values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstream.operators.dims import checked_broadcast, movie_dim, movie_ids, movie_titles

# A title ends with "(yyyy)" or "(yyyy, yyyy, ...)" before trailing white space;
# group 1 is the first year.
RELEASE_YEARS = r"\(([0-9]{4})(?:, [0-9]{4})*\)\s*$"
UNSPECIFIED_GENRE = "(unspecified)"


def release_year(title):
    found = F.regexp_extract(title, RELEASE_YEARS, 1)
    return F.when(found != "", found.cast("int"))


def titles_by_release_year(catalog: DataFrame, year: int = 1993) -> DataFrame:
    movies = movie_titles(catalog).select("movieid", "title",
                                       release_year(F.col("title")).alias("release_year"))
    return movies.where(F.col("release_year") == F.lit(year))


def user_top_movies(ratings: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Each user's k best catalog movies by their highest rating of each.

    Ratings first collapse to one row per (user, movie), so a user's window
    holds at most one row per movie; the row-number filter is applied per
    partition before the shuffle as well (window group limit)."""
    known = ratings.join(checked_broadcast(movie_ids(catalog)), "movieid", "left_semi")
    best = known.groupBy("userid", "movieid").agg(F.max("rating").alias("rating"))
    order = Window.partitionBy("userid").orderBy(F.desc("rating"), "movieid")
    top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    titles = checked_broadcast(movie_titles(catalog))
    return top.join(titles, "movieid").select(
        "userid", F.col("rank").cast("int").alias("rank"), "movieid", "title", "rating")


def top_movie_per_genre(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per genre, the movie with the highest mean rating; ties go to more
    rating rows, then the smaller movieid.

    The winner is a max over a struct, which combines map-side, so a genre
    holding most movies never gathers in one task."""
    per_movie = (ratings.groupBy("movieid")
                 .agg(F.avg("rating").alias("mean_rating"),
                      F.count(F.lit(1)).alias("rating_rows")))
    movies = checked_broadcast(movie_dim(catalog).where(F.col("genres").isNotNull()))
    genre = F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre_raw")
    exploded = (per_movie.join(movies, "movieid")
                .select("movieid", "title", "mean_rating", "rating_rows", genre)
                .withColumn("genre", F.trim(F.col("genre_raw")))
                .where((F.col("genre") != "") & (F.col("genre") != UNSPECIFIED_GENRE)))
    best = F.max(F.struct("mean_rating", "rating_rows", (-F.col("movieid")).alias("neg_id"),
                          "movieid", "title")).alias("best")
    return exploded.groupBy("genre").agg(best).select(
        "genre", "best.movieid", "best.title", "best.mean_rating", "best.rating_rows")


def most_liked_and_disliked(ratings: DataFrame, catalog: DataFrame, k: int = 10,
                            high: float = 4.0, low: float = 1.0) -> DataFrame:
    """The k movies with most ratings above ``high`` and the k with most below
    ``low``, each ranked by that count, then movieid."""
    rating = F.col("rating")
    known = ratings.join(checked_broadcast(movie_ids(catalog)), "movieid", "left_semi")
    votes = known.groupBy("movieid").agg(
        F.count(F.when(rating > F.lit(high), 1)).alias("likes"),
        F.count(F.when(rating < F.lit(low), 1)).alias("dislikes"))
    kinds = F.explode(F.array(
        F.struct(F.lit("liked").alias("kind"), F.col("likes").alias("votes")),
        F.struct(F.lit("disliked").alias("kind"), F.col("dislikes").alias("votes"))))
    stacked = (votes.select("movieid", kinds.alias("v"))
               .select("v.kind", "movieid", "v.votes").where(F.col("votes") > 0))
    order = Window.partitionBy("kind").orderBy(F.desc("votes"), "movieid")
    ranked = stacked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    titles = checked_broadcast(movie_titles(catalog))
    return ranked.join(titles, "movieid").select(
        "kind", F.col("rank").cast("int").alias("rank"), "movieid", "title", "votes")


def unrated_movies(ratings: DataFrame, catalog: DataFrame, user: int = 4169) -> DataFrame:
    """Catalog movies the user has no rating row for (a 0 counts as rated)."""
    rated = ratings.where(F.col("userid") == F.lit(user).cast("bigint")).select("movieid")
    return (movie_titles(catalog).join(rated, "movieid", "left_anti")
            .select(F.lit(user).cast("bigint").alias("userid"), "movieid", "title"))


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def daily_top_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Per ``day``, the k known movies that most users rated; ties go to the
    smaller movieid.

    A day's window holds one row per movie, so it is bounded by ``movies``."""
    users = ratings.groupBy("day", "movieid").agg(F.countDistinct("userid").alias("users"))
    order = Window.partitionBy("day").orderBy(F.desc("users"), "movieid")
    titles = checked_broadcast(movies.select("movieid", "title"))
    ranked = users.join(titles, "movieid").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "movieid", "title", "users")


def genre_rating_stats(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per genre: rated movies, rating rows and mean rating over usable rows
    of catalog movies, splitting the genre string on the pipe.

    Rows are first reduced to one (count, sum) per movie map-side, so the
    per-genre step only sees one row per movie and genre."""
    per_movie = ratings.groupBy("movieid").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    movies = checked_broadcast(movie_dim(catalog).where(F.col("genres").isNotNull()))
    genre = F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre_raw")
    exploded = (per_movie.join(movies, "movieid").select("movieid", "n", "total", genre)
                .withColumn("genre", F.trim(F.col("genre_raw")))
                .where((F.col("genre") != "") & (F.col("genre") != UNSPECIFIED_GENRE)))
    return exploded.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"), F.sum("n").alias("rating_rows"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"))


def rating_value_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value with their share of all usable rows;
    values outside 0 to 5 or off the half-step grid show up here."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("rating_rows"))
    total = counts.agg(F.sum("rating_rows").alias("total"))
    on_grid = (F.col("rating") >= 0) & (F.col("rating") <= 5) & (F.col("rating") * 2 == F.floor(F.col("rating") * 2))
    return counts.join(F.broadcast(total)).select("rating", "rating_rows", (F.col("rating_rows") / F.col("total")).alias("share"),
                         on_grid.alias("on_scale"))
