"""DuckDB reference queries for the ``loading`` jobs."""

from halfstar.plans.common_sql import parse_double, parse_integer

RATING_LINE_FIELDS = f"""
SELECT line_no, {parse_integer("f[1]")} AS user_id, {parse_integer("f[2]")} AS movie_id,
       {parse_double("f[3]")} AS rating, {parse_integer("f[4]")} AS ts
FROM (SELECT line_no, string_split(line, '::') AS pieces, if(len(pieces) = 4, pieces, NULL) AS f
      FROM rating_lines)"""

SCAN_RATINGS = f"""
SELECT user_id, movie_id, rating, ts FROM ({RATING_LINE_FIELDS}) JOIN rating_lines USING (line_no)
WHERE len(string_split(line, '::')) = 4"""

MOVIE_LINE_FIELDS = """
SELECT line_no, f[1] AS movie_id, coalesce(f[2], '') AS title,
       coalesce(array_to_string(f[3:], '::'), '') AS genres
FROM (SELECT line_no, string_split(line, '::') AS f FROM movie_lines)"""

SCAN_MOVIES = f"SELECT {parse_integer('movie_id')} AS movie_id, title, genres FROM ({MOVIE_LINE_FIELDS})"

TAB_SEPARATED_LINES = (
    "SELECT line_no, replace(line, '::', chr(9)) AS line FROM rating_lines"
)
