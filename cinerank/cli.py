"""Command-line entry points for the batch and streaming jobs.

    python -m cinerank.cli import      --source DIR --out DIR   (DIR holds import/movies, import/ratings, import/tags)
    python -m cinerank.cli apply-writes --tables DIR --out DIR
    python -m cinerank.cli statistics  --tables DIR --out DIR
    python -m cinerank.cli refresh-statistics --tables DIR --out DIR   (adds the logged ratings to the stored statistics)
    python -m cinerank.cli forget-users --tables DIR --source FILE --out DIR   (FILE holds the usernames; DIR must be new)
    python -m cinerank.cli offline     --tables DIR --out DIR [--rank 50 --iterations 5 --reg 0.01 --seed 42]
    python -m cinerank.cli tune        --tables DIR --out DIR [--ranks 30,40,50,60,70 --regs 1,0.1,0.001]
    python -m cinerank.cli index       --tables DIR --out DIR
    python -m cinerank.cli log-filter  --source DIR --sink DIR --checkpoint DIR
    python -m cinerank.cli ingest      --source DIR --sink DIR --checkpoint DIR
    python -m cinerank.cli stream-recs --source DIR --tables DIR --sink DIR --checkpoint DIR
    python -m cinerank.cli live        --source DIR --tables DIR --sink DIR --checkpoint DIR

``log-filter`` and ``ingest`` read server log lines, ``stream-recs`` the payloads
that ``log-filter`` forwards, and ``live`` runs both in one process.  With
``--kafka SERVERS`` the source is a topic, as is the sink of ``log-filter``.

``--tables`` is a folder of Parquet tables named like :data:`cinerank.schemas.TABLES`.
Streaming commands run until stopped (2-second micro-batches) unless ``--once``
is given, which processes what is available and exits.
"""

from __future__ import annotations

import argparse

from cinerank.session import build_session


def _floats(text: str) -> list[float]:
    return [float(x) for x in text.split(",") if x]


def _ints(text: str) -> list[int]:
    return [int(x) for x in text.split(",") if x]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinerank")
    parser.add_argument("command", choices=["import", "apply-writes", "statistics", "refresh-statistics", "forget-users", "offline", "tune", "index", "log-filter",
                                            "ingest", "stream-recs", "live"])
    parser.add_argument("--kafka", metavar="SERVERS")
    parser.add_argument("--tables")
    parser.add_argument("--out")
    parser.add_argument("--source")
    parser.add_argument("--sink")
    parser.add_argument("--checkpoint")
    parser.add_argument("--rank", type=int, default=50)
    parser.add_argument("--iterations", type=int, default=5)
    parser.add_argument("--reg", type=float, default=0.01)
    parser.add_argument("--seed", type=int, default=42)
    parser.add_argument("--ranks", type=_ints, default=[30, 40, 50, 60, 70])
    parser.add_argument("--regs", type=_floats, default=[1.0, 0.1, 0.001])
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"cinerank-{args.command}")
    from cinerank.sources.tables import Tables

    trigger = {"availableNow": True} if args.once else None
    if args.command == "import":
        from cinerank.plans.imports import import_source_files
        from cinerank.sources.textfiles import read_text_folder

        lines = read_text_folder(spark, args.source) if args.source else Tables(spark, args.tables).import_lines
        print(import_source_files(lines, f"{args.out}/import"))
    elif args.command == "apply-writes":
        from cinerank.plans.requests import apply_writes

        t = Tables(spark, args.tables)
        print(apply_writes(t.api_requests, t.users, f"{args.out}/writes"))
    elif args.command == "statistics":
        from cinerank.plans.statistics import statistics_job

        t = Tables(spark, args.tables)
        print(statistics_job(t.ratings, t.movies, f"{args.out}/statistics"))
    elif args.command == "refresh-statistics":
        from cinerank.operators.users import accepted_ratings
        from cinerank.plans.statistics import refresh_statistics_job

        t = Tables(spark, args.tables)
        print(refresh_statistics_job(accepted_ratings(t.api_requests, t.users), t.movies, f"{args.out}/statistics"))
    elif args.command == "forget-users":
        from cinerank.plans.erasure import forget_users_job, tables_of_users

        print(forget_users_job(tables_of_users(Tables(spark, args.tables)), spark.read.parquet(args.source), args.out))
    elif args.command == "offline":
        from cinerank.plans.collaborative import offline_recommendations

        t = Tables(spark, args.tables)
        print(offline_recommendations(t.ratings, t.movies, f"{args.out}/offline", args.rank, args.iterations, args.reg,
                                      args.seed))
    elif args.command == "tune":
        from cinerank.plans.collaborative import tune_grid
        from cinerank.sources import snapshots

        grid = tune_grid(spark, Tables(spark, args.tables).ratings, args.ranks, args.regs, args.iterations, args.seed)
        print(snapshots.publish(grid, f"{args.out}/als_tuning"))
        grid.where("is_best").show()
    elif args.command == "index":
        from cinerank.operators import catalog
        from cinerank.plans.search import build_search_index

        t = Tables(spark, args.tables)
        print(build_search_index(catalog.movies_with_tags(t.movies, catalog.tag_sets(t.tags)), f"{args.out}/postings"))
    else:
        from cinerank.streaming import jobs, sources

        def source(files):
            return sources.rating_log_kafka(spark, args.kafka, args.source) if args.kafka else files(spark, args.source)

        if args.command == "log-filter":
            to = {"sink_format": "kafka", "kafka_options": {"kafka.bootstrap.servers": args.kafka, "topic": args.sink}} if args.kafka else {}
            queries = [jobs.start_log_filter(source(sources.rating_log_files), args.sink, args.checkpoint, trigger, **to)]
        elif args.command == "ingest":
            queries = [jobs.start_event_ingest(source(sources.rating_log_files), f"{args.sink}/events", f"{args.sink}/quarantine",
                                               args.checkpoint, trigger)]
        else:
            from cinerank.operators import collaborative as cf
            from cinerank.session import materialize
            from cinerank.sources import snapshots

            t = Tables(spark, args.tables)
            # Each start takes the similarities of the current model.
            pairs = materialize(cf.item_similarity(t.item_factors))
            sims = spark.read.parquet(snapshots.publish(pairs, f"{args.sink}/similarity", ["mid", "rid"]))
            places = (sims, t.ratings, f"{args.sink}/lists", f"{args.sink}/rated", args.checkpoint)
            if args.command == "live":
                queries = jobs.start_live_path(source(sources.rating_log_files), f"{args.sink}/topic", *places, trigger)
            else:
                queries = [jobs.start_stream_recommendations(source(sources.rating_payload_files), *places, trigger=trigger)]
        if trigger is None:
            spark.streams.awaitAnyTermination()
        for query in queries:
            query.awaitTermination()


if __name__ == "__main__":
    main()
