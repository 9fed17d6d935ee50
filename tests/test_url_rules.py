"""URL text rules against a plain-Python version on many generated URLs."""

import random

from storeflow.functions.urls import url_host, url_parameter, url_path

TOKENS = ["http://", "https://", "android-app://", "shop.example", "Shop.Example", ":8080",
          "/", "/", "a", "b/", "?", "&", "=", "#frag", "id=", "uid=", "utm_source=", "x",
          "page=2", "%20", ""]


def python_host(url):
    for p in ("android-app://", "http://", "https://"):
        url = url.replace(p, "")
    return url.split("/", 1)[0].split("?", 1)[0]


def python_path(url):
    for p in ("http://", "https://"):
        url = url.replace(p, "")
    if "/" in url:
        return url.split("/", 1)[1].split("?", 1)[0]
    return "" if "?" in url else url


def python_parameter(url, name):
    key = name + "="
    if key not in url:
        return None
    value = url.split(key, 1)[1].split("&", 1)[0]
    return value or None


def test_url_rules_match_plain_python(spark):
    rnd = random.Random(5)
    urls = ["".join(rnd.choice(TOKENS) for _ in range(rnd.randint(0, 9))) for _ in range(3000)]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, u string")
    got = df.select("i", url_host("u"), url_path("u"), url_parameter("u", "id"),
                    url_parameter("u", "utm_source")).orderBy("i").collect()
    for row, u in zip(got, urls):
        assert tuple(row)[1:] == (python_host(u), python_path(u), python_parameter(u, "id"),
                                  python_parameter(u, "utm_source")), u


def test_null_url_gives_nulls(spark):
    df = spark.createDataFrame([(None,)], "u string")
    assert tuple(df.select(url_host("u"), url_path("u"), url_parameter("u", "id")).first()) == (
        None, None, None)
