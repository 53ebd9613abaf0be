from concurrent.futures import ThreadPoolExecutor
from ferry.session import create_once, read_text


def test_a_file_is_created_once(spark, scratch):
    path = f"{scratch}/new folder/once"
    with ThreadPoolExecutor(16) as pool:
        made = list(pool.map(lambda i: create_once(spark, path, f"writer {i}"), range(64)))
    assert made.count(True) == 1
    assert read_text(spark, path) == f"writer {made.index(True)}"
