"""Reports over the stored star warehouse (the six ``dw_`` tables).

Joins go from ``dw_user`` to a dimension on the dimension's unique key. A
dimension key shared by many users (a common address, a shared phone) is a
skewed join key on the user side only; adaptive execution splits such
partitions, and the unique dimension side never multiplies rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starload.functions import in_range, number_value
from starload.schemas import (
    CONTACT, DATE_OF_BIRTH, LOCATION, LOGIN, REGISTER, REPORT_ORDER, USER, USER_REFERENCES, StarTable,
)
from starload.sources.landed import read_stored


def _stored(spark: SparkSession, folder: str, table: StarTable) -> DataFrame:
    return read_stored(spark, folder, table)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def rebuild_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Full user records: each stored user with its five dimension rows."""
    users = _stored(spark, folder, USER)
    out = users
    for _, key, dim in USER_REFERENCES:
        out = out.join(_stored(spark, folder, dim), key, "left")
    order = [*USER.column_names,
             *LOCATION.column_names[1:], *CONTACT.column_names[1:],
             *LOGIN.column_names[1:],
             *REGISTER.column_names[1:], *DATE_OF_BIRTH.column_names[1:]]
    return out.select(*order)


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose non-null reference has no row in its dimension table."""
    users = _stored(spark, folder, USER)
    parts = []
    for ref, key, dim in USER_REFERENCES:
        keys = _stored(spark, folder, dim).select(F.col(dim.key).alias(key))
        missing = users.filter(F.col(key).isNotNull()).join(keys, key, "left_anti")
        parts.append(missing.select("user_id", F.lit(ref).alias("reference"), F.col(key).alias("ref_key")))
    return _union(parts)


def orphan_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension rows that no stored user refers to."""
    users = _stored(spark, folder, USER)
    parts = []
    for _, key, dim in USER_REFERENCES:
        used = users.select(F.col(key).alias(dim.key)).filter(F.col(dim.key).isNotNull()).distinct()
        orphans = _stored(spark, folder, dim).select(dim.key).join(used, dim.key, "left_anti")
        parts.append(orphans.select(F.lit(dim.name).alias("table_name"), F.col(dim.key).alias("key")))
    return _union(parts)


def nationality_gender_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users per (nationality, gender), grouped exactly as stored."""
    return (_stored(spark, folder, USER).groupBy("nationality", "gender")
            .agg(F.count(F.lit(1)).alias("users")))


def age_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users per ten-year band of their stored age."""
    users = _stored(spark, folder, USER).select("dob_id")
    dob = _stored(spark, folder, DATE_OF_BIRTH).select("dob_id", "age")
    joined = users.join(dob, "dob_id", "left")
    band = (F.floor(F.col("age") / F.lit(10)) * 10).cast("int")
    return (joined.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("users"), F.min("age").alias("min_age"), F.max("age").alias("max_age")))


def registration_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users per registration year, with their stored tenure range."""
    users = _stored(spark, folder, USER).select("registered_id")
    reg = _stored(spark, folder, REGISTER)
    joined = users.join(reg, "registered_id", "left")
    return (joined.groupBy(F.year("registered_date").cast("int").alias("cohort"))
            .agg(F.count(F.lit(1)).alias("users"),
                 F.min("years_since_registration").alias("min_tenure"),
                 F.max("years_since_registration").alias("max_tenure")))


def _valid_pair(lat_text: str, lon_text: str) -> tuple[Column, Column, Column]:
    lat, lon = number_value(lat_text), number_value(lon_text)
    ok = in_range(lat, 90.0) & in_range(lon, 180.0)
    return F.when(ok, lat), F.when(ok, lon), ok


def country_coordinate_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of valid stored coordinates per country."""
    loc = _stored(spark, folder, LOCATION)
    lat, lon, ok = _valid_pair("coordinates_latitude", "coordinates_longitude")
    placed = loc.select("country", lat.alias("lat"), lon.alias("lon"), ok.alias("ok"))
    return (placed.groupBy("country")
            .agg(F.count(F.lit(1)).alias("locations"),
                 F.count(F.when(F.col("ok"), 1)).alias("placed"),
                 F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
                 F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon")))


def geo_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users per ten-degree cell of their stored location."""
    users = _stored(spark, folder, USER).select("location_id")
    loc = _stored(spark, folder, LOCATION).select("location_id", "coordinates_latitude", "coordinates_longitude")
    lat, lon, ok = _valid_pair("coordinates_latitude", "coordinates_longitude")
    cells = (users.join(loc, "location_id", "inner")
             .select(lat.alias("lat"), lon.alias("lon"), ok.alias("ok"))
             .filter(F.col("ok")))
    return (cells.groupBy((F.floor(F.col("lat") / 10) * 10).cast("int").alias("cell_lat"),
                          (F.floor(F.col("lon") / 10) * 10).cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("users")))


def email_domain(email: Column) -> Column:
    """Lower-cased text after the last ``@``, surrounding white space removed;
    null when there is no ``@``."""
    after = F.substring_index(email, "@", -1)
    trimmed = F.regexp_replace(after, r"(?U)^\s+|\s+$", "")
    return F.when(email.contains("@"), F.lower(trimmed))


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored contacts per email domain."""
    contacts = _stored(spark, folder, CONTACT)
    return (contacts.select(email_domain(F.col("email")).alias("domain"))
            .filter(F.col("domain").isNotNull())
            .groupBy("domain").agg(F.count(F.lit(1)).alias("contacts")))


def whole_years(born: Column, as_of: Column) -> Column:
    """Whole years from ``born`` to ``as_of``; a birthday on ``as_of`` counts."""
    before_birthday = ((F.month(as_of) < F.month(born))
                       | ((F.month(as_of) == F.month(born)) & (F.dayofmonth(as_of) < F.dayofmonth(born))))
    return (F.year(as_of) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_dob_mismatch(spark: SparkSession, folder: str, as_of: str = "2026-06-01") -> DataFrame:
    """Stored users whose stored age and date of birth disagree by over a year."""
    users = _stored(spark, folder, USER).select("user_id", "dob_id")
    dob = _stored(spark, folder, DATE_OF_BIRTH)
    joined = users.join(dob, "dob_id", "inner").filter(F.col("dob").isNotNull() & F.col("age").isNotNull())
    computed = whole_years(F.col("dob"), F.to_date(F.lit(as_of)))
    return (joined.withColumn("computed_age", computed)
            .filter(F.abs(F.col("age") - F.col("computed_age")) > 1)
            .select("user_id", "dob", "age", "computed_age"))


def refreshed_tenure(register: DataFrame, as_of_year: int) -> DataFrame:
    """Registration rows with tenure recomputed for ``as_of_year``; rows
    without a registration date keep their stored tenure."""
    tenure = F.when(F.col("registered_date").isNotNull(),
                    (F.lit(as_of_year) - F.year("registered_date")).cast("int")
                    ).otherwise(F.col("years_since_registration"))
    return register.select("registered_id", "registered_date", tenure.alias("years_since_registration"))


def stored_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls, distinct values, empty strings and text lengths of every
    column of the six stored tables.

    Each table is turned into (column, value) pairs and reduced to one row
    per distinct pair first, which combines on the map side; the per-column
    profile is then a small second aggregation. This avoids one exact
    distinct count per column over the raw rows.
    """
    parts = []
    for table in REPORT_ORDER:
        df = _stored(spark, folder, table)
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c.name).alias("column_name"), F.lit(c.kind == "string").alias("is_text"),
                     F.col(c.name).cast("string").alias("value"))
            for c in table.columns])).alias("p")).select("p.*")
        per_value = pairs.groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
        length = F.when(F.col("is_text"), F.char_length("value"))
        profile = (per_value.groupBy("column_name", "is_text")
                   .agg(F.sum("n").cast("bigint").alias("rows"),
                        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
                        F.count("value").alias("distinct_values"),
                        F.sum(F.when(F.col("is_text") & (F.col("value") == ""), F.col("n")).otherwise(0))
                        .cast("bigint").alias("empty"),
                        F.min(length).cast("int").alias("min_length"),
                        F.max(length).cast("int").alias("max_length")))
        declared = spark.createDataFrame([(c.name,) for c in table.columns], "column_name string")
        counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("rows", "nulls", "distinct_values", "empty")]
        parts.append(declared.join(profile, "column_name", "left").select(
            F.lit(table.name).alias("table_name"), "column_name", *counts, "min_length", "max_length"))
    return _union(parts)


def dimension_sharing(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys held by two or more stored users."""
    users = _stored(spark, folder, USER)
    refs = [(r, k) for r, k, _ in USER_REFERENCES if r != "login"]
    pairs = users.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("reference"), F.col(k).alias("ref_key")) for r, k in refs
    ])).alias("p")).select("p.*").filter(F.col("ref_key").isNotNull())
    return (pairs.groupBy("reference", "ref_key").agg(F.count(F.lit(1)).alias("users"))
            .filter(F.col("users") >= 2))


# The same results stated in SQL (DuckDB, over the stored tables as views of the same names)
# stating each report's result; tests compare the jobs with it.

NATIONALITY_GENDER_COUNTS_SQL = """
SELECT nationality, gender, count(*)::BIGINT AS users
FROM dw_user GROUP BY nationality, gender
"""

AGE_BAND_COUNTS_SQL = """
SELECT CAST(floor(d.age / 10.0) * 10 AS INTEGER) AS band, count(*)::BIGINT AS users,
       min(d.age)::INTEGER AS min_age, max(d.age)::INTEGER AS max_age
FROM dw_user u LEFT JOIN dw_date_of_birth d ON u.dob_id = d.dob_id
GROUP BY 1
"""

REGISTRATION_COHORTS_SQL = """
SELECT CAST(year(r.registered_date) AS INTEGER) AS cohort, count(*)::BIGINT AS users,
       min(r.years_since_registration)::INTEGER AS min_tenure,
       max(r.years_since_registration)::INTEGER AS max_tenure
FROM dw_user u LEFT JOIN dw_register r ON u.registered_id = r.registered_id
GROUP BY 1
"""

DANGLING_REFERENCES_SQL = """
SELECT user_id, 'dob' AS reference, dob_id AS ref_key FROM dw_user
 WHERE dob_id IS NOT NULL AND dob_id NOT IN (SELECT dob_id FROM dw_date_of_birth)
UNION ALL
SELECT user_id, 'registered', registered_id FROM dw_user
 WHERE registered_id IS NOT NULL AND registered_id NOT IN (SELECT registered_id FROM dw_register)
UNION ALL
SELECT user_id, 'location', location_id FROM dw_user
 WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM dw_location)
UNION ALL
SELECT user_id, 'login', login_id FROM dw_user
 WHERE login_id IS NOT NULL AND login_id NOT IN (SELECT login_id FROM dw_login)
UNION ALL
SELECT user_id, 'contact', contact_id FROM dw_user
 WHERE contact_id IS NOT NULL AND contact_id NOT IN (SELECT contact_id FROM dw_contact)
"""

ORPHAN_DIMENSION_ROWS_SQL = """
SELECT 'location' AS table_name, location_id AS key FROM dw_location
 WHERE location_id NOT IN (SELECT location_id FROM dw_user WHERE location_id IS NOT NULL)
UNION ALL
SELECT 'contact', contact_id FROM dw_contact
 WHERE contact_id NOT IN (SELECT contact_id FROM dw_user WHERE contact_id IS NOT NULL)
UNION ALL
SELECT 'login', login_id FROM dw_login
 WHERE login_id NOT IN (SELECT login_id FROM dw_user WHERE login_id IS NOT NULL)
UNION ALL
SELECT 'register', registered_id FROM dw_register
 WHERE registered_id NOT IN (SELECT registered_id FROM dw_user WHERE registered_id IS NOT NULL)
UNION ALL
SELECT 'date_of_birth', dob_id FROM dw_date_of_birth
 WHERE dob_id NOT IN (SELECT dob_id FROM dw_user WHERE dob_id IS NOT NULL)
"""

DIMENSION_SHARING_SQL = """
SELECT reference, ref_key, count(*)::BIGINT AS users FROM (
  SELECT 'dob' AS reference, dob_id AS ref_key FROM dw_user
  UNION ALL SELECT 'registered', registered_id FROM dw_user
  UNION ALL SELECT 'location', location_id FROM dw_user
  UNION ALL SELECT 'contact', contact_id FROM dw_user
) WHERE ref_key IS NOT NULL GROUP BY reference, ref_key HAVING count(*) >= 2
"""

REBUILD_PROFILES_SQL = """
SELECT u.user_id, u.dob_id, u.registered_id, u.location_id, u.login_id, u.contact_id, u.gender, u.nationality,
       l.street, l.city, l.state, l.country, l.postcode, l.coordinates_latitude, l.coordinates_longitude,
       c.phone, c.cell, c.email, g.username, g.password, g.salt, g.md5, g.sha1, g.sha256,
       r.registered_date, r.years_since_registration, d.dob, d.age
FROM dw_user u
LEFT JOIN dw_location l ON u.location_id = l.location_id
LEFT JOIN dw_contact c ON u.contact_id = c.contact_id
LEFT JOIN dw_login g ON u.login_id = g.login_id
LEFT JOIN dw_register r ON u.registered_id = r.registered_id
LEFT JOIN dw_date_of_birth d ON u.dob_id = d.dob_id
"""

AGE_DOB_MISMATCH_SQL = """
SELECT user_id, dob, age, computed_age FROM (
  SELECT u.user_id, d.dob, d.age,
         CAST(2026 - year(d.dob) - CASE WHEN month(d.dob) > 6 OR (month(d.dob) = 6 AND day(d.dob) > 1)
                                        THEN 1 ELSE 0 END AS INTEGER) AS computed_age
  FROM dw_user u JOIN dw_date_of_birth d ON u.dob_id = d.dob_id
  WHERE d.dob IS NOT NULL AND d.age IS NOT NULL
) WHERE abs(age - computed_age) > 1
"""

REFRESH_TENURE_SQL = """
SELECT registered_id, registered_date,
       CAST(CASE WHEN registered_date IS NULL THEN years_since_registration
                 ELSE 2026 - year(registered_date) END AS INTEGER) AS years_since_registration
FROM dw_register
"""

EMAIL_DOMAIN_COUNTS_SQL = r"""
SELECT lower(regexp_replace(regexp_extract(email, '@([^@]*)$', 1), '^\s+|\s+$', '', 'g')) AS domain,
       count(*)::BIGINT AS contacts
FROM dw_contact WHERE contains(email, '@') GROUP BY 1
"""

_NUMBER_SQL = (r"CASE WHEN regexp_full_match(regexp_replace({c}, '^\s+|\s+$', '', 'g'), "
               r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
               r"THEN CAST(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS DOUBLE) END")

_PLACED_SQL = f"""
  SELECT *, lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND lat IS NOT NULL AND lon IS NOT NULL AS ok
  FROM (SELECT *, {_NUMBER_SQL.format(c="coordinates_latitude")} AS lat,
                  {_NUMBER_SQL.format(c="coordinates_longitude")} AS lon FROM dw_location)
"""

COUNTRY_COORDINATE_BOUNDS_SQL = f"""
SELECT country, count(*)::BIGINT AS locations, count(*) FILTER (WHERE ok)::BIGINT AS placed,
       min(lat) FILTER (WHERE ok) AS min_lat, max(lat) FILTER (WHERE ok) AS max_lat,
       min(lon) FILTER (WHERE ok) AS min_lon, max(lon) FILTER (WHERE ok) AS max_lon
FROM ({_PLACED_SQL}) GROUP BY country
"""

GEO_GRID_DENSITY_SQL = f"""
SELECT CAST(floor(p.lat / 10) * 10 AS INTEGER) AS cell_lat, CAST(floor(p.lon / 10) * 10 AS INTEGER) AS cell_lon,
       count(*)::BIGINT AS users
FROM dw_user u JOIN ({_PLACED_SQL}) p ON u.location_id = p.location_id
WHERE p.ok GROUP BY 1, 2
"""


def _column_profile_sql() -> str:
    parts = []
    for t in REPORT_ORDER:
        for c in t.columns:
            text = c.kind == "string"
            value = f'"{c.name}"' if text else f'CAST("{c.name}" AS VARCHAR)'
            parts.append(
                f"SELECT '{t.name}' AS table_name, '{c.name}' AS column_name, count(*)::BIGINT AS rows, "
                f"(count(*) - count({value}))::BIGINT AS nulls, count(DISTINCT {value})::BIGINT AS distinct_values, "
                + (f"count(*) FILTER (WHERE {value} = '')::BIGINT AS empty, "
                   f"min(length({value}))::INTEGER AS min_length, max(length({value}))::INTEGER AS max_length "
                   if text else "0::BIGINT AS empty, NULL::INTEGER AS min_length, NULL::INTEGER AS max_length ")
                + f"FROM {t.stored_name}")
    return "\nUNION ALL\n".join(parts)


STORED_COLUMN_PROFILE_SQL = _column_profile_sql()
