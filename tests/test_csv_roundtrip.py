"""Encoding movie rows as message lines and splitting them again gives the
rows back, for arbitrary titles and genres (property-based)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feed_model import split_csv
from reelstream.operators import messages as msg
from reelstream.operators import producer
from reelstream.schemas import FEED_MESSAGES

# Titles may hold commas, quotes, spaces, line breaks and non-Latin letters.
# (A tab at the edge of a field that needs no quotes would be trimmed by the
# splitting rules, so tabs are left out.)
_title = st.text(alphabet=st.sampled_from(list('ab ,"\r\nÅ音-()1')), max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(_title, st.one_of(st.none(), _title)), min_size=40, max_size=60))
def test_movie_lines_split_back(spark, rows):
    movies = spark.createDataFrame([(i + 1, t, g) for i, (t, g) in enumerate(rows)],
                                   "movieid BIGINT, title STRING, genres STRING")
    lines = producer.movie_lines(movies).collect()
    data = [("movie-feed", 0, i, None, line.value) for i, line in enumerate(lines)]
    parsed = {r.movieid: (r.title, r.genres)
              for r in msg.parse_movie_messages(spark.createDataFrame(data, FEED_MESSAGES)).collect()}
    for i, (title, genres) in enumerate(rows):
        fields = split_csv(lines[i].value)
        assert fields == [str(i + 1), title, genres or "", "m"], (lines[i].value, fields)
        assert parsed[i + 1] == (title, genres or None)
