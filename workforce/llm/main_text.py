"""The main text of web pages, told from menus, adverts and other surroundings.

A page is cut into blocks of text. A linear-chain conditional random field labels each
block as main text or not, from the tags and names around it, its words and links, and
its neighbour's label. It learns from pages that mark their article.
"""

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most pages that the model is trained on.
MOST_TRAINING_PAGES = 1_000
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Text in these is never shown as part of a page's text.
UNSEEN_TAGS = frozenset("head iframe noscript object script style svg template textarea title".split())
# A closing tag of these is often left out.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
SURROUNDING_TAGS = frozenset("nav header footer aside form menu button select dialog".split())
ARTICLE_TAGS = frozenset("article main".split())
SURROUNDING_NAMES = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|header|menu|nav\w*|newsletter|notices?|popup|"
    r"promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])"
)
ARTICLE_NAMES = re.compile(r"(?i)(?:^|[\s_-])(?:article\w*|body|content|entry|main|post|story|text)(?:$|[\s_-])")

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.DOTALL)
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "noscript", "iframe")}
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
FEATURES = 12


def blocks(page: str) -> list[tuple[str, np.ndarray]]:
    """The page's leaf blocks in order: text with single spaces, and features."""
    found: list[tuple[str, np.ndarray]] = []
    open_tags: list[tuple[str, bool, bool]] = []  # tag, within surroundings, within the article
    open_at: list[int] = []  # the number of each open element
    elements: list[tuple[str, bool, list[int]]] = []  # tag, named like surroundings, the elements around it and itself
    sizes: list[int] = []  # characters of text in paragraphs of each element
    within: list[list[int]] = []  # the elements around each block
    parts: list[str] = []
    linked = [0]

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not any(tag in UNSEEN_TAGS for tag, _, _ in open_tags):
            tags = {tag for tag, _, _ in open_tags}
            words = text.count(" ") + 1
            within.append(open_at.copy())
            for k in open_at if "p" in tags else ():
                sizes[k] += len(text)
            found.append((text, np.array([
                1, bool(tags & SURROUNDING_TAGS), bool(tags & ARTICLE_TAGS), 0, any(a for _, _, a in open_tags),
                "p" in tags, "li" in tags, any(t in tags for t in ("h1", "h2", "h3")), min(words, 50) / 50, words < 4,
                min(1, linked[0] / len(text)), text[-1] in ".!?:;\"'”»…",
            ], float)))
        parts.clear()
        linked[0] = 0

    def text(piece: str) -> None:
        parts.append(piece)
        if any(tag == "a" for tag, _, _ in open_tags[-4:]):
            linked[0] += len(piece)

    at = 0
    while match := _TOKEN.search(page, at):
        text(page[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag in BLOCK_TAGS or tag in UNSEEN_TAGS:
            close()
        if match[1]:
            places = [k for k, (name, _, _) in enumerate(open_tags) if name == tag]
            if places:
                del open_tags[places[-1] :], open_at[places[-1] :]
        elif tag in _RAW_END:
            end = _RAW_END[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID_TAGS and not match[3].endswith("/"):
            if tag in _SELF_CLOSING:
                places = [k for k, (name, _, _) in enumerate(open_tags) if name == tag]
                fences = [k for k, (name, _, _) in enumerate(open_tags) if name in ("ul", "ol", "dl", "table", "div", "article", "section")]
                if places and places[-1] > max(fences, default=-1):
                    del open_tags[places[-1] :], open_at[places[-1] :]
            names = " ".join(a or b or c for a, b, c in _NAMED.findall(match[3])) if match[3] else ""
            open_tags.append((tag, bool(SURROUNDING_NAMES.search(names)), bool(ARTICLE_NAMES.search(names))))
            open_at.append(len(elements))
            elements.append((tag, open_tags[-1][1], open_at.copy()))
            sizes.append(0)
    text(page[at:])
    close()
    # What holds the article is no surroundings, even if its name tells of a menu or sidebar in it.
    articles = [k for k, (tag, _, _) in enumerate(elements) if tag in ARTICLE_TAGS]
    if articles:
        holders = set(elements[max(articles, key=lambda k: sizes[k])][2])
    else:
        titled = {k for tag, _, around in elements if tag == "h1" for k in around} or set(range(len(elements)))
        holders = {k for k in titled if 2 * sizes[k] > max(sizes)}
    holders |= {k for k, (tag, _, _) in enumerate(elements) if tag in ("html", "body")}
    for (_, features), around in zip(found, within, strict=True):
        features[3] = any(elements[k][1] and k not in holders for k in around)
    return found


class BlockModel:
    """A conditional random field with two labels: 0 for surroundings, 1 for main text."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, 2))
        # Tags and names of surroundings count against a block even where few training pages have them.
        self.weights[[1, 3], 0] = 8
        # Without training pages, paragraphs, headings and long texts count as main text, short texts and links do not.
        self.weights[[5, 7, 8], 1] = 1
        self.weights[[9, 10], 0] = 0.5, 2
        self.steps = np.zeros((2, 2))

    def _expected(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each block's label and of each pair of neighbouring labels."""
        scores = x @ self.weights
        forward, backward = scores.copy(), np.zeros_like(scores)
        for k in range(1, len(x)):
            forward[k] += np.logaddexp.reduce(forward[k - 1][:, None] + self.steps, 0)
        for k in range(len(x) - 2, -1, -1):
            backward[k] = np.logaddexp.reduce(self.steps + (scores[k + 1] + backward[k + 1])[None], 1)
        total = np.logaddexp.reduce(forward[-1])
        pairs = forward[:-1, :, None] + self.steps + (scores[1:] + backward[1:])[:, None, :] - total
        return np.exp(forward + backward - total), np.exp(pairs).sum(0)

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 6) -> "BlockModel":
        """Follow the gradient of the likelihood, page by page."""
        for k in range(rounds):
            for x, y in pages:
                labels, pairs = self._expected(x)
                seen = np.zeros((2, 2))
                np.add.at(seen, (y[:-1], y[1:]), 1)
                rate = 0.3 / (1 + k) / len(x)
                self.weights += rate * (x.T @ (np.eye(2)[y] - labels)) - 1e-4 * self.weights
                self.steps += rate * (seen - pairs) - 1e-4 * self.steps
        return self

    def labels(self, x: np.ndarray) -> np.ndarray:
        """The likeliest sequence of labels."""
        scores, back = x @ self.weights, np.zeros((len(x), 2), int)
        best = scores[0]
        for k in range(1, len(x)):
            reached = best[:, None] + self.steps
            back[k] = reached.argmax(0)
            best = reached.max(0) + scores[k]
        path = [int(best.argmax())]
        for k in range(len(x) - 1, 0, -1):
            path.append(back[k][path[-1]])
        return np.array(path[::-1])


def train(pages: DataFrame) -> BlockModel:
    """Learn from up to :data:`MOST_TRAINING_PAGES` pages that mark their article with a tag, chosen by a hash.

    Main text is what lies in the article but not in surroundings within it. In half of
    the pages the tag is hidden from the model, so that it learns the other signs too.
    """
    marked = pages.filter(F.col("html").rlike("(?i)<(article|main)[ >]")).select("page_id", "html")
    chosen = marked.withColumn("order", F.xxhash64("page_id")).orderBy("order", "page_id").limit(MOST_TRAINING_PAGES)

    def read(batches):
        for batch in batches:
            found = [[x.tolist() for _, x in blocks(page)] for page in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.list_(pa.float64())))], names=["blocks"])

    examples = []
    for k, row in enumerate(chosen.select("html").mapInArrow(read, "blocks array<array<double>>").collect()):
        if row["blocks"]:
            x = np.array(row["blocks"])
            y = ((x[:, 2] > 0) & (x[:, 1] == 0) & (x[:, 3] == 0)).astype(int)
            x[:, 2] *= k % 2
            examples.append((x, y))
    return BlockModel().fit(examples)


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line breaks. A page that is null, empty or all surroundings has an
    empty text.
    """
    model = train(pages)

    def read(batches):
        for batch in batches:
            texts = []
            for page in batch.column(2).to_pylist():
                found = blocks(page or "")
                labels = model.labels(np.array([x for _, x in found])) if found else []
                texts.append("\n".join(text for (text, _), label in zip(found, labels, strict=True) if label))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string, n_chars long")


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
