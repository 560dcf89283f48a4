"""Expected results for queries over binary or mixed-format deliveries, computed sequentially."""

from collections import Counter, defaultdict
from statistics import fmean

from tallyshed.sources.feeds import DELIVERIES
from tests import sequential as plain


def books_load(data_dir):
    rows = plain.load_books(data_dir)
    return [
        (*row[:8], None if row[8] is None else float(row[8]), row[9]) for row in rows
    ]


def sales_load(data_dir):
    return plain.load_sales(data_dir)


def scan_msgpack(data_dir):
    return _stringify_fields(plain.load_books(data_dir))


def scan_pickle(data_dir):
    return _stringify_fields(plain.load_sales(data_dir))


def songs_load(data_dir):
    return _add_row_numbers(plain.load_songs(data_dir)[0])


def stream_song_deliveries(data_dir):
    return plain.load_songs(data_dir)[0]


def union_sources(data_dir):
    kinds = ("msgpack", "blocks", "lines")
    return [
        (kind, *row) for kind in kinds for row in plain.load_songs(data_dir, kind)[0]
    ]


def parse_bool_any_case(data_dir):
    value_counts = Counter()
    for _, kind, _, records in plain.files(data_dir, "song_files"):
        for record in records or []:
            if kind != "lines" or len(record) == len(plain.SONG_KEYS):
                value = record[7] if kind == "lines" else record.get("explicit")
                value_counts[
                    str(value).lower() if isinstance(value, bool) else value
                ] += 1
    return [
        (text, count, (text or "").lower() == "true")
        for text, count in value_counts.items()
    ]


def songs_rejects(data_dir):
    return plain.load_songs(data_dir)[1]


def reject_malformed(data_dir):
    return plain.car_models(data_dir)[1]


def car_specs_load(data_dir):
    return _add_row_numbers(plain.car_specs(data_dir)[0])


def car_specs_strict_load(data_dir):
    first_error_by_file = {
        row[0]: (row[1], *row[3:]) for row in reversed(plain.car_specs(data_dir)[1])
    }
    return [
        (
            (file_id, False, 0, *first_error_by_file[file_id])
            if file_id in first_error_by_file
            else (file_id, True, len(records), None, None, None)
        )
        for file_id, _, _, records in plain.files(data_dir, "car_files", "csv")
    ]


def append_rows(data_dir):
    return plain.read_stored_rows(data_dir, "books") + [
        row[2:] for row in books_load(data_dir)
    ]


def songs_append_delivery(data_dir):
    stored = plain.read_stored_rows(data_dir, "songs")
    new_songs = _add_row_numbers(
        [row[2:] for row in plain.load_songs(data_dir, "msgpack")[0]], _next_id(stored)
    )
    return [(*song, False) for song in stored] + [(*song, True) for song in new_songs]


def sales_append_delivery(data_dir):
    stored = plain.read_stored_rows(data_dir, "book_sales")
    new_sales = [row[2:] for row in plain.load_sales(data_dir)]
    stored_counts = Counter(sale[2] for sale in stored)
    new_counts = Counter(sale[2] for sale in new_sales)
    prices_by_place = _group_by_key(
        (place, price) for _, price, place, _ in stored + new_sales
    )
    return [
        (
            place,
            stored_counts[place],
            new_counts[place],
            sum(prices) if prices else None,
        )
        for place, prices in prices_by_place
    ]


def books_upsert_delivery(data_dir):
    stored = plain.read_stored_rows(data_dir, "books")
    latest_by_isbn = {row[7]: row[2:] for row in books_load(data_dir) if row[7]}
    stored_isbns = {book[5] for book in stored}
    unchanged = [(*book, "kept") for book in stored if book[5] not in latest_by_isbn]
    return unchanged + [
        (*book, "updated" if isbn in stored_isbns else "inserted")
        for isbn, book in latest_by_isbn.items()
    ]


def delivery_audit(data_dir):
    return [
        (
            table,
            file_id,
            kind,
            size,
            records is not None,
            None if records is None else len(records),
        )
        for table in DELIVERIES
        for file_id, kind, size, records in plain.files(data_dir, table)
    ]


def delivery_field_drift(data_dir):
    rows = []
    for table in DELIVERIES:
        for kind in ("msgpack", "pickle", "json", "blocks"):
            records = [
                r
                for *_, file_records in plain.files(data_dir, table, kind)
                for r in file_records or []
            ]
            for key in {key for record in records for key in record}:
                values = [record[key] for record in records if key in record]
                blank_count = sum(value is None or value == "" for value in values)
                rows.append(
                    (
                        table,
                        kind,
                        key,
                        len(values),
                        len(records) - len(values),
                        blank_count,
                    )
                )
    return rows


def books_job(data_dir):
    books = [row[2:] for row in books_load(data_dir)]
    by_views = sorted(books, key=lambda book: (book[7] is None, -(book[7] or 0)))
    well_rated = [book for book in by_views if (book[6] or 0) > 4]
    genre_counts = Counter(book[2] for book in books)
    ranked_genres = sorted(
        genre_counts.items(), key=lambda item: (-item[1], _nulls_first_key(item[0]))
    )
    return _flatten_reports(
        top_viewed=_add_row_numbers(
            (book[0], _to_float(book[7])) for book in by_views[:76]
        ),
        well_rated=_add_row_numbers(
            (book[0], _to_float(book[7])) for book in well_rated[:76]
        ),
        genre_frequency=_add_row_numbers(
            (genre, float(count)) for genre, count in ranked_genres
        ),
        rating_stats=_compute_statistics(
            [book[6] for book in books if book[6] is not None]
        ),
    )


def book_sales_job(data_dir):
    genres_by_title = defaultdict(list)
    for _, _, title, _, genre, *_ in plain.load_books(data_dir):
        genres_by_title[title].append(genre)
    joined_rows = [
        (genre, title, price)
        for _, _, title, price, _, _ in plain.load_sales(data_dir)
        if title is not None
        for genre in genres_by_title[title]
    ]
    by_price = sorted(
        joined_rows, key=lambda row: (_nulls_first_key(row[2]), row[1])
    ) or [(None, None, None)]
    prices_by_genre = _group_by_key((genre, price) for genre, _, price in joined_rows)
    return _flatten_reports(
        genre=[
            (genre, fmean(prices) if prices else None, len(prices))
            for genre, prices in prices_by_genre
        ],
        cheapest=[(by_price[0][1], _to_float(by_price[0][2]), None)],
        dearest=[(by_price[-1][1], _to_float(by_price[-1][2]), None)],
        listing=[(None, None, len(joined_rows))],
    )


def songs_job(data_dir):
    songs = [(row[0], *row[3:]) for row in songs_load(data_dir)]

    def rank_ascending(rows, column_index, limit):
        ordered = sorted(rows, key=lambda song: song[column_index])[:limit]
        return _add_row_numbers(
            (song[0], song[2], float(song[column_index])) for song in ordered
        )

    genre_counts = sorted(Counter(song[6] for song in songs).items())
    tempo_stats = _compute_statistics([song[5] for song in songs])
    return _flatten_reports(
        shortest=rank_ascending(songs, 3, 76),
        after_2000=rank_ascending([song for song in songs if song[4] > 2000], 4, 81),
        tempo_stats=[
            (row_number, None, label, value) for row_number, label, value in tempo_stats
        ],
        genre_frequency=_add_row_numbers(
            (None, genre, float(count)) for genre, count in genre_counts
        ),
    )


def products_job(data_dir):
    return plain.replay_change_log(
        plain.load_products(data_dir), plain.load_changes(data_dir)
    )


def cars_job(data_dir):
    makers, models, cars, details = _build_car_tables(data_dir)
    max_engine_size = max((car[3] for car in details), default=None)
    sales_by_maker = _group_by_key(
        (maker, sales_volume) for maker, _, sales_volume, _ in models
    )
    return _flatten_reports(
        best_sellers=[(makers[m[0]], m[1], m[2]) for m in models if (m[2] or 0) > 200],
        top_priced=[car[:3] for car in sorted(details, key=lambda car: -car[2])[:5]],
        type_counts=[
            (None, vehicle_type, float(n))
            for vehicle_type, n in Counter(c[1] for c in details).items()
        ],
        maker_sales=[
            (makers[name], name, fmean(sales) if sales else None)
            for name, sales in sales_by_maker
        ],
        largest_engine=[
            (car[0], car[1], car[3]) for car in details if car[3] == max_engine_size
        ],
        long_bodies=[(car[0], None, car[7]) for car in cars if (car[7] or 0) > 180],
    )


def run_all_jobs(data_dir):
    makers, models, cars, details = _build_car_tables(data_dir)
    car_tables = dict(
        maker=makers, model=models, detail=details, dimension=cars, performance=cars
    )
    return _flatten_reports(
        books_job=[("book", len(plain.load_books(data_dir)))],
        book_sales_job=[("sale", len(plain.load_sales(data_dir)))],
        songs_job=[("song", len(songs_load(data_dir)))],
        products_job=[("product", len(products_job(data_dir)))],
        cars_job=[(name, len(rows)) for name, rows in car_tables.items()],
    )


def run_next_delivery(data_dir):
    songs, products = plain.read_stored_rows(data_dir, "songs"), plain.read_stored_rows(
        data_dir, "products"
    )
    next_song_id = _next_id(songs)
    next_product_id = _next_id(products)
    songs += _add_row_numbers(
        [row[2:] for row in plain.load_songs(data_dir)[0]], next_song_id
    )
    products += _add_row_numbers(
        [row[1:] for row in plain.load_products(data_dir)], next_product_id
    )
    products = plain.replay_change_log(products, plain.load_changes(data_dir))
    return _flatten_reports(
        song=[
            (key, key >= next_song_id, *values, *[None] * 8) for key, *values in songs
        ],
        product=[
            (key, key >= next_product_id, *[None] * 9, *values)
            for key, *values in products
        ],
    )


def cars_append_delivery(data_dir):
    stored = [
        plain.read_stored_rows(data_dir, name)
        for name in ("car_makers", "car_models", "car_specs")
    ]
    delivered_makers, delivered_models, delivered_cars, _ = _build_car_tables(data_dir)
    stored_names = {name for _, name in stored[0]}
    new_makers = _add_row_numbers(
        [(name,) for name in delivered_makers if name not in stored_names],
        _next_id(stored[0]),
    )
    min_id_by_name = {
        name: key for key, name in sorted(stored[0] + new_makers, reverse=True)
    }
    new_models = [(min_id_by_name[name], *values) for name, *values in delivered_models]
    new_cars = _add_row_numbers(
        [car[1:] for car in delivered_cars], _next_id(stored[2])
    )

    def build_report_rows(makers, models, cars, is_new):
        return _flatten_reports(
            maker=[(*maker, None, is_new) for maker in makers],
            model=[(*model[:3], is_new) for model in models],
            detail=[(*car[:3], is_new) for car in cars if None not in car[2:4]],
            dimension=[(car[0], None, car[7], is_new) for car in cars],
            performance=[(car[0], None, car[10], is_new) for car in cars],
        )

    return build_report_rows(*stored, False) + build_report_rows(
        new_makers, new_models, new_cars, True
    )


def _next_id(rows):
    return max((row[0] for row in rows), default=0) + 1


def _build_car_tables(data_dir):
    models = [row[2:] for row in plain.car_models(data_dir)[0]]
    maker_names = sorted({model[0] for model in models}, key=_nulls_first_key)
    cars = _add_row_numbers(row[2:] for row in plain.car_specs(data_dir)[0])
    details = [car for car in cars if None not in car[2:4]]
    return (
        {name: maker_id for maker_id, name in enumerate(maker_names, 1)},
        models,
        cars,
        details,
    )


def _flatten_reports(**reports):
    return [(name, *row) for name, rows in reports.items() for row in rows]


def _add_row_numbers(rows, start=1):
    return [(row_number, *row) for row_number, row in enumerate(rows, start)]


def _compute_statistics(values):
    aggregations = {"sum": sum, "min": min, "max": max, "mean": fmean}
    return _add_row_numbers(
        (name, agg_func(values) if values else None)
        for name, agg_func in aggregations.items()
    )


def _group_by_key(pairs):
    """Group non-null values by key. Keys with only null values get an empty list."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key] += [] if value is None else [value]
    return groups.items()


def _nulls_first_key(value):
    return value is not None, value


def _to_float(value):
    return None if value is None else float(value)


def _stringify_fields(rows):
    return [
        (*row[:2], *(None if v is None else str(v) for v in row[2:])) for row in rows
    ]
