"""Players over topics and over roster documents, on invented records."""

import datetime

from pitchtab.operators import archive
from pitchtab.operators import player_seasons as PS
from pitchtab.plans import archive_queries
from pitchtab.sources import tables


def test_topics_of_a_player_come_together(spark, tmp_path):
    day = datetime.datetime(2025, 1, 1)
    files = [
        ("a", "2024_Misc.csv", day, "Player,Squad,Born,Fls,fls\nann,Reds,1999,3,4\nann,Reds,1999,8,8\n,Reds,1999,1,1\n"),
        ("b", "2024_Shots.csv", day, "Rk,Player,Squad,Born,Sh\n1,ann,Reds,1999,\n2,bob,Reds,,5\n3,cut\n"),
        ("c", "2024_Shots.csv", day - datetime.timedelta(1), "Player,Squad,Born,Sh\nold,Reds,1999,7\n"),
    ]
    spark.createDataFrame(files, tables.ARCHIVE_FILES).write.parquet(f"{tmp_path}/archive_files.parquet")
    got = archive_queries.player_season_table(spark, str(tmp_path)).collect()
    assert sorted((r.season, r.player, r.squad, r.born, r.topics, [tuple(s) for s in r.stats]) for r in got) == [
        (2024, "ann", "Reds", "1999", ["Misc", "Shots"], [("Misc", "Fls", "3"), ("Misc", "fls", "4"), ("Shots", "Rk", "1")]),
        (2024, "bob", "Reds", None, ["Shots"], [("Shots", "Rk", "2"), ("Shots", "Sh", "5")]),
    ]
    files = archive.only_latest(archive.archive_files(tables.archive_files(spark, str(tmp_path))))
    PS.write_wide_tables(PS.player_records(archive.good_records(archive.records(files))), f"{tmp_path}/wide")
    wide = spark.read.parquet(f"{tmp_path}/wide/season=2024")
    assert wide.columns == ["player", "squad", "born", "Misc.Fls", "Misc.fls.1", "Shots.Rk", "Shots.Sh"]
    assert sorted(map(tuple, wide.collect())) == [
        ("ann", "Reds", "1999", "3", "4", "1", None),
        ("bob", "Reds", None, None, None, "2", "5"),
    ]
