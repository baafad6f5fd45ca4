"""Random synthetic tables with frequent key collisions.

Values are sampled from small pools, so names, addresses, ids and timestamps produce duplicates, ties and boundary cases.
Some pages and files are intentionally malformed.
"""

import random
from datetime import timedelta

from tests import support
from tests.support import TODAY, ago

PRODUCT_NAMES = [
    "Alpha WiFi",
    "alpha wifi",
    "Alpha WiFi ",
    "Béta/2",
    "Gam\xa0ma",
    "O'Neil [x]",
    "😀 50%_",
    "dummy",
    "",
    None,
]
MISSPELT_NAMES = [
    "Alpha Wif",
    "lpha WiFii",
    "Beta/2",
    "GAM MA",
    "😀 5",
    "x",
    " ",
    "nothing alike",
    "Fresh One",
]
EMAILS = [
    "a@x.example",
    "A@x.example",
    " a@x.example",
    "b+c~!*'()@x.example",
    "é@x.example",
    "f@x.example",
]
BAD_EMAILS = [
    "a@x.example\n",
    "no-at",
    "a@b",
    "a@@b.c",
    "@b.c",
    "a@.c",
    "a@b.",
    "",
    None,
]
DATES = [
    "2025/9/28",
    "2025/9/29",
    "2025/09/29",
    " 2025/10/4\n",
    "2025/10/5",
    "2025/10/10",
    "2024/2/29",
    "2025/2/3",
]
BAD_DATES = [
    "0987/1/2",
    "9999/1/1",
    "2025/2/30",
    "2025/13/1",
    "2025/0/0",
    "2025-09-03",
    "TBA",
    " ",
    "",
    None,
]
VERSIONS = ["1.0", "1.10", "2.0", "2.0b", "", None]
SOCKETS = ["AM5", "AM5", "am5", "1700", "AM4", "1851", "sTR5", "", None]
FLAGS = [True, False, None]
IPS = [
    "10.0.0.1",
    "10.0.0.1:80",
    "10.0.0.1:9x",
    "2001:db8::1",
    "2001:db8::a",
    "::ffff:10.0.0.2",
    "",
    None,
]
SEARCH_TERMS = [
    "",
    "a",
    "WIFI",
    "wifi amd",
    "i a",
    "É",
    "%_",
    ".*",
    "😀 5",
    "amd am5",
    "  ",
    "wifi amd am5 x",
    None,
]
ERRORS = [
    "Timeout 30s exceeded ERR_TOO_MANY_REDIRECTS",
    "ERR_TOO_MANY_REDIRECTS",
    "x\nnet::ERR_NAME_NOT_RESOLVED",
    "page.waitForSelector: closed",
    "\xa0timeout exceeded \r\nmore",
    "😀" * 60,
    "",
]


def generate_random_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice
    product_ids = [f"p{i}" for i in range(24)] + ["dummy"]
    subscriber_ids = [f"u{i}" for i in range(1500)] + ["dummy", "odd@id"]
    hot_ids = subscriber_ids[:6] + ["n1", "n2", "n3", "dummy"]
    addresses = EMAILS + [f"new{i}@x.example" for i in range(12)]

    def random_date():
        return choice(DATES * 3 + BAD_DATES)

    def random_timestamp(days=20):
        return ago(
            hours=12 * rng.randrange(2 * days), microseconds=choice([0, 0, 0, 1, -1])
        )

    def make_log(id_column, rows):
        """Assign non-chronological ids, duplicate 10% of the rows and randomise the arrival order."""
        rows = [
            {**row, id_column: row_id}
            for row, row_id in zip(rows, rng.sample(range(-50, 5000), len(rows)))
        ]
        rows += rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    def make_product(product_id):
        fields = {
            "maker": choice(["AMD", "AMD", "Intel", "", None]),
            "socket": choice(SOCKETS),
            "releasedate": random_date(),
        }
        fields |= {
            "link": choice(["l", "l", "l", "", None]),
            "biospage": choice([f"b{rng.randrange(30)}"] * 4 + ["", None]),
        }
        return support.product(
            product_id,
            choice(PRODUCT_NAMES + [f"Solo {product_id}"] * 6),
            random_date(),
            heldversion=choice(VERSIONS),
            **fields,
        )

    def make_subscriber(subscriber_id):
        email = (
            choice(EMAILS[:4] + BAD_EMAILS)
            if subscriber_id in hot_ids or rng.random() < 0.05
            else f"{subscriber_id}@x.example"
        )
        fields = {
            "givenversion": choice(VERSIONS),
            "lastcontacted": random_date(),
            "signupdate": random_date(),
            "donator": choice(FLAGS),
        }
        return support.make_subscriber(
            subscriber_id,
            choice(PRODUCT_NAMES * 6 + MISSPELT_NAMES),
            random_date(),
            email=email,
            verified=choice(FLAGS),
            **fields,
        )

    def make_fetch():
        html = choice(
            [support.make_release_page(choice(VERSIONS[:-1]), random_date() or "")] * 5
            + ["<p>gone</p>", None]
        )
        path = f"mb/amd/Fresh%20{choice(['One', 'Two'])}/bios{choice(['', 1])}.html"
        url = f"https://{choice(['www', 'pg'])}.boards.example/{path}"
        fields = {
            "attempt": rng.randint(1, 6),
            "url": choice([url, "b1", "", None]),
            "fetched_at": random_timestamp(2),
        }
        fields["error"] = choice(ERRORS + [None] * 14)
        return support.make_fetch(
            choice(product_ids + ["gone", None]),
            html,
            TODAY - timedelta(rng.randrange(5)),
            **fields,
        )

    def make_listing_entry():
        name = choice(
            PRODUCT_NAMES[:-1]
            + ["Fresh One", "Fresh\xa0One", "Fresh T/wo", "Fresh Three"]
        )
        return [
            name,
            choice(SOCKETS[:-1]),
            choice(["AMD", "AMD", "by INTEL", ""]),
            "Full",
        ][: choice([4, 4, 4, 3, 2, 0])]

    def make_event():
        kind = choice(
            ["submit"] * 6 + ["confirm"] * 3 + ["unsubscribe"] * 2 + ["other"]
        )
        subscriber_id = choice(hot_ids + [f"r{rng.randrange(60)}"] * 8 + [None])
        fields = {"honeypot": choice([None, ""] * 6 + [" ", "spam"]), "ip": choice(IPS)}
        address = choice(addresses * 3 + [addresses[0]] * 20 + BAD_EMAILS)
        return support.make_event(
            kind,
            choice([random_timestamp()] * 30 + [ago(days=45)]),
            address,
            subscriber_id,
            choice(PRODUCT_NAMES + ["?"]),
            **fields,
        )

    def make_send():
        fields = {
            "mail_kind": choice(["update"] * 3 + ["confirm", "other"]),
            "error": choice(["bounced", None]),
        }
        fields |= {"product": choice(PRODUCT_NAMES), "sentversion": choice(VERSIONS)}
        sent_at = random_timestamp(choice([1, 1, 9])) - timedelta(
            seconds=choice([0, 0, 29, 30, 2700])
        )
        return support.make_send(
            choice(hot_ids * 20 + subscriber_ids[:400]),
            sent_at,
            rng.random() < 0.8,
            **fields,
        )

    def make_request():
        ts = ago(
            days=choice([0, 0, 0, 9]),
            seconds=choice([rng.randrange(240), 60]),
            microseconds=choice([0, 0, 1]),
        )
        return support.make_request(
            choice(IPS),
            ts,
            search_term=choice(SEARCH_TERMS),
            search_socket=choice(SOCKETS),
        )

    def make_command():
        subscriber_commands = [
            "find_subscriber",
            "delete_subscriber",
            "verify",
            "make_donor",
            "reset_version",
            "reset_date",
        ]
        if rng.random() < 0.8:
            return support.command(
                choice(subscriber_commands),
                choice(hot_ids + ["odd@id"] + EMAILS + BAD_EMAILS),
            )
        return support.command(
            choice(["delete_product", "clear_version", "find_product"]),
            choice(product_ids + PRODUCT_NAMES),
        )

    def make_catalogue_entry():
        return {
            **make_product(choice(product_ids + ["old", None])),
            "socket": choice([1700, "AM5"]),
        }

    def make_subscriber_entry():
        return {
            **make_subscriber(choice(hot_ids + [None])),
            "donator": choice([True, "true", 1]),
            "x": [1],
        }

    def make_json_files(kind, make_entry):
        bodies = [[make_entry() for _ in range(6)] for _ in range(3)]
        bodies += [[], [{}], make_entry(), [make_entry(), 1], '[{"id": "x"', " ", None]
        return [
            support.make_json_file(kind, f"{kind}-{i}.json", body)
            for i, body in enumerate(bodies)
        ]

    def make_saves(make_row, ids):
        return make_log(
            "save_id",
            [
                {**make_row(choice(ids)), "saved_at": random_timestamp(1)}
                for _ in range(30)
            ],
        )

    def make_sighting():
        product_id = choice(product_ids + ["p0"] * 10 + ["gone"])
        return support.sighting(
            product_id,
            random_timestamp(),
            choice(VERSIONS + [f"9.{rng.randrange(30)}"] * 3),
            random_date(),
            choice(PRODUCT_NAMES),
        )

    return {
        "products": [make_product(product_id) for product_id in product_ids],
        "subscribers": [
            make_subscriber(subscriber_id) for subscriber_id in subscriber_ids
        ],
        "crawl_pages": make_log("fetch_id", [make_fetch() for _ in range(260)]),
        "release_sightings": make_log(
            "sighting_id", [make_sighting() for _ in range(300)]
        ),
        "listing_pages": [
            support.make_listing(*(make_listing_entry() for _ in range(size)))
            for size in (0, 15, 15, 15)
        ]
        + [support.make_listing(html="allmodels = [['cut', 'AM5', 'AMD'], ['of")],
        "json_files": make_json_files("catalogue", make_catalogue_entry)
        + make_json_files("subscribers", make_subscriber_entry),
        "product_saves": make_saves(make_product, product_ids + ["q1", "q2"]),
        "subscriber_saves": make_saves(make_subscriber, hot_ids),
        "admin_commands": make_log("command_id", [make_command() for _ in range(140)]),
        "subscription_events": make_log("event_id", [make_event() for _ in range(700)]),
        "send_log": make_log("send_id", [make_send() for _ in range(700)]),
        "request_log": make_log("request_id", [make_request() for _ in range(700)]),
    }
