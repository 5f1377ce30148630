"""Every job whose result SQL can state, compared row for row with DuckDB over the same tables."""

import pytest

from helpers import assert_same_rows, data_dir, duck, duck_rows, rows_of
from starforge.jobs import analytics, audits, relational, wide
ORDERED = {
    (relational, "songplays_preview", "SONGPLAYS_PREVIEW_SQL"),
    (wide, "session_playlist", "SESSION_PLAYLIST_SQL"),
    (analytics, "top_songs", "TOP_SONGS_SQL"),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job,sql", sorted(ORDERED, key=lambda c: c[1]), ids=lambda c: getattr(c, "__name__", c))
def test_ordered_job_matches_sql(spark, folder, module, job, sql):
    path = data_dir(folder)
    got = rows_of(getattr(module, job)(spark, path))
    assert_same_rows(got, duck_rows(duck(path), getattr(module, sql)), ordered=True)


def test_unique_play_ids_cover_every_play(spark):
    path = data_dir("odd")
    got = audits.unique_play_ids(spark, path).count()
    want = duck(path).execute("SELECT count(*) FROM activity_log WHERE page = 'NextSong'").fetchone()[0]
    assert got == want


def test_approx_listeners_within_five_percent(spark):
    path = data_dir("sf0.01")
    est = {r[0]: r[1] for r in audits.approx_listeners_per_song(spark, path).collect()}
    exact = dict(duck(path).execute(audits.EXACT_LISTENERS_PER_SONG_SQL).fetchall())
    assert set(est) == set(exact)
    for title, n in exact.items():
        assert abs(est[title] - n) <= 0.05 * n, (title, est[title], n)
    small = [t for t, n in exact.items() if n <= 100]
    assert sum(est[t] != exact[t] for t in small) <= max(1, len(small) // 100)
