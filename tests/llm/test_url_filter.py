from __future__ import annotations

import math
import zlib
from collections import Counter

from statline.llm.url_filter import judge_urls


def test_scores_equal_a_plain_model(spark):
    """Made-up addresses; the models learn from those whose checksum doesn't divide by five."""
    urls = [f"http://shop{i}.net/cheap/{i * 37 % 101}" for i in range(70)] + [f"http://news{i}.org/en/story-{i}" for i in range(70)]
    urls += [f"http://{w}{i}.com/en/{w}" for i, w in enumerate(("news", "shop", "story", "cheap", "é", "x" * 3000))]
    table = spark.createDataFrame([(i, u, 0.0) for i, u in enumerate(urls + urls[:9])], "page_id long, url string, score double")
    found = {r.page_id: r for r in judge_urls(table, allow=["org/"], block=["net/"]).collect()}
    plain = [u.removeprefix("http://") for u in urls]
    seen = {True: Counter(), False: Counter()}
    for text in plain[:140]:
        if zlib.crc32(text.encode()) % 5:
            marked = "\x02" * 4 + text
            for i in range(len(text)):
                for n in range(5):
                    context = marked[i + 4 - n:i + 4]
                    seen[".org/" in text].update([(context, marked[i + 4]), (context, None)])

    def chance(counts: Counter, marked: str, i: int) -> float:
        p = 1 / 256
        for n in range(5):
            context = marked[i - n:i]
            p = (counts[context, marked[i]] + 4 * p) / (counts[context, None] + 4)
        return p

    scores = []
    for text in plain:
        marked = "\x02" * 4 + text
        scores.append(sum(math.log(chance(seen[True], marked, i) / chance(seen[False], marked, i)) for i in range(4, len(marked))) / len(text))
    assert len(found) == len(urls) + 9
    assert all(math.isclose(found[i].score, s, abs_tol=1e-5) for i, s in enumerate(scores))
    assert all(found[i].verdict == found[len(urls) + i].verdict for i in range(9))
    # One limit parts the verdicts of addresses without a rule.
    free = [found[i] for i in range(140, len(urls))]
    assert max([r.score for r in free if r.verdict == "block"], default=-99) < min([r.score for r in free if r.verdict == "allow"], default=99)
