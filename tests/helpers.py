import datetime as dt

SPIN_SCHEMA = ("batch_day date, artist_id bigint, artist_name string, track_id bigint, "
               "track_title string, date_time timestamp, elapsed_seconds int, "
               "play_source string, listener_id bigint")
LISTENER_SCHEMA = ("listener_id bigint, age string, gender string, subscription_type string, "
                   "country string, zipcode int, snapshot_day date")

D = dt.date(2019, 2, 8)
UTC = dt.timezone.utc


def ts(h, m=0, s=0, day=D):
    return dt.datetime(day.year, day.month, day.day, h, m, s, tzinfo=UTC)


def spin(listener=1, secs=100, track=10, artist=1, t=None, day=D, source="Station",
         title="song", name="artist"):
    return (day, artist, name, track, title, t or ts(12), secs, source, listener)


def listener(lid=1, zipcode=10001, sub="Plus", day=D, age="18-25", gender="F", country="US"):
    return (lid, age, gender, sub, country, zipcode, day)


def spins_df(spark, rows):
    return spark.createDataFrame(rows, SPIN_SCHEMA)


def listeners_df(spark, rows):
    return spark.createDataFrame(rows, LISTENER_SCHEMA)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def rows(df):
    return [tuple(r) for r in df.collect()]

