"""The main text of web pages, from a network that reads a page's blocks in both directions.

A page is cut into blocks: runs of text between elements that start a new line. A block is described by the names of
all elements around it (tags and the words of their class, id and role), by its words, both hashed, and by its length
and share of links. Two long short-term memories read the blocks forwards and backwards, so that each block is judged
with the whole page in view: a paragraph after "3 comments" is not one of the article.

The network learns from a bounded sample of the pages themselves. Pages with ``<article>`` or ``<main>`` name their own
article. Because most sites mark it differently, the sample's texts are also laid out anew, with furniture around and
between them, under the names that sites commonly give these parts.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import slices
from tessera.tables import read_table

NAMES, WORDS, HIDDEN = 256, 128, 24
INPUTS = NAMES + WORDS + 6

#: Elements whose content is never shown as text, comments, declarations, and tags. An unfinished tag ends the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(svg|template|select|object)\b[^>]*>.*?</\2\s*>|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>|</?[a-z][^>]*(?:>|\Z)""", re.S | re.I)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base col embed hr input link meta param source track".split())
#: An element that ends when one of these begins beside it.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """Hashed names of all elements around it, its text, the share of it in links, and whether it is article text:
    true or false where the page's own elements say so, else null."""

    names: frozenset[int]
    text: str
    linked: float
    main: bool | None


class Slots(dict):
    """Slot of each name or word, remembered; forgets everything when it grows large."""

    def __init__(self, slots: int):
        super().__init__()
        self.slots = slots

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        slot = self[word] = zlib.crc32(word.encode("utf-8", "replace")) % self.slots
        return slot


NAME_SLOTS = Slots(NAMES)


def slots_of_names(tag: str, attributes: str) -> frozenset[int]:
    words = [x.lower() for value in NAMING.findall(attributes) for x in NAME.findall(value)] if attributes else []
    return frozenset(NAME_SLOTS[x] for x in [tag, *words])


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space turned into single spaces."""
    found, pieces, linked, link = [], [], 0, None
    stack, at = [("", frozenset(), None)], 0  # name, names so far, whether the elements so far mark the article

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            found.append(Block(stack[-1][1], text, min(1.0, linked / len(text)), stack[-1][2]))
        pieces.clear()
        linked = 0

    def take(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = html.unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            linked += len(piece) if link is not None else 0

    opened: dict[str, int] = {}

    def pop() -> None:
        nonlocal link
        opened[stack.pop()[0]] -= 1
        link = None if link is not None and link > len(stack) else link

    for mark in MARKUP.finditer(page):
        take(page[at:mark.start()])
        at, tag = mark.end(), (mark[4] or "").lower()
        if not tag or tag in INLINE:
            if tag == "a":
                link = None if mark[3] else len(stack)
            elif tag == "br":
                pieces.append(" ")
            continue
        flush()
        if mark[3]:
            if opened.get(tag):
                while stack[-1][0] != tag:
                    pop()
                pop()
        elif tag not in EMPTY:
            if stack[-1][0] == "p" or tag in CLOSED_BY.get(stack[-1][0], ()):
                pop()
            _, names, main = stack[-1]
            if tag in ("article", "main"):
                main = main is not False
            elif tag in ("nav", "aside", "footer", "form") or tag == "header" and not main:
                main = False
            elif tag == "body":
                main = None
            stack.append((tag, names | slots_of_names(tag, mark[5]), main))
            opened[tag] = opened.get(tag, 0) + 1
    take(page[at:])
    flush()
    return found


def features(page: list[Block], words: Slots) -> np.ndarray:
    """One row of inputs per block."""
    x = np.zeros((len(page), INPUTS), np.float32)
    for place, (row, block) in enumerate(zip(x, page)):
        row[list(block.names)] = 1
        some = block.text.lower().split()
        counts = np.bincount([words[w] for w in some], minlength=WORDS)
        row[NAMES:NAMES + WORDS] = counts / np.sqrt((counts ** 2).sum())
        row[-6:] = (1, np.log1p(len(block.text)) / 4, block.linked, block.text[-1] in ".!?:\"", place / len(page),
                    np.log1p(place) / 4)
    return x


class Network(NamedTuple):
    """For each direction the weights of the inputs and of the memory's last output, and the weights of the verdict."""

    inputs: np.ndarray
    recurrent: np.ndarray
    verdict: np.ndarray


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def remember(steps: np.ndarray, recurrent: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """Outputs of one memory for ``steps`` (place, page, gates); with ``keep`` also what learning needs of each step."""
    h = c = np.zeros((steps.shape[1], HIDDEN), steps.dtype)
    out, kept = np.empty((*steps.shape[:2], HIDDEN), steps.dtype), []
    for t, step in enumerate(steps):
        z = step + h @ recurrent
        gates, new = sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
        if keep:
            kept.append((gates, new, c, h))
        c = f * c + i * new
        h = out[t] = o * np.tanh(c)
    return out, kept


def unlearn(slopes: np.ndarray, recurrent: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the steps and of ``recurrent`` from those of the outputs."""
    back, weights = np.empty((*slopes.shape[:2], 4 * HIDDEN), slopes.dtype), np.zeros_like(recurrent)
    dh = dc = np.zeros_like(slopes[0])
    for t in range(len(slopes) - 1, -1, -1):
        gates, new, before, h = kept[t]
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
        state = np.tanh(f * before + i * new)
        dh = dh + slopes[t]
        dc = dc + dh * o * (1 - state ** 2)
        dz = back[t]
        dz[:, :3 * HIDDEN] = np.concatenate([dc * new, dc * before, dh * state], 1) * gates * (1 - gates)
        dz[:, 3 * HIDDEN:] = dc * i * (1 - new ** 2)
        weights += h.T @ dz
        dh, dc = dz @ recurrent.T, dc * f
    return back, weights


def laid_out(sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For pages whose blocks lie one after another: the row of each (place, page) read forwards and backwards. Places
    beyond a page's end repeat its row at the end, where nothing that counts comes after."""
    sizes = np.array(sizes)
    starts, places = np.cumsum(sizes) - sizes, np.minimum(np.arange(sizes.max())[:, None], sizes - 1)
    return starts + places, starts + sizes - 1 - places


def judge(x: np.ndarray, sizes: list[int], net: Network) -> np.ndarray:
    """Log-odds that each block belongs to the article, for pages of ``sizes`` blocks."""
    total = np.full(len(x), net.verdict[-1], np.float32)
    for way, rows in enumerate(laid_out(sizes)):
        out, _ = remember((x @ net.inputs[way])[rows], net.recurrent[way])
        part = np.empty(len(x), np.float32)
        inside = np.arange(len(rows))[:, None] < np.array(sizes)
        part[rows[inside]] = (out @ net.verdict[way * HIDDEN:(way + 1) * HIDDEN])[inside]
        total += part
    return total


def train(pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 5, batch: int = 24, seed: int = 7) -> Network:
    """The network for ``(inputs, labels)`` of pages. A label is 1 for article text, 0 for anything else."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.1, (2, INPUTS, 4 * HIDDEN)).astype(np.float32),
                  rng.normal(0, 0.15, (2, HIDDEN, 4 * HIDDEN)).astype(np.float32), np.zeros(2 * HIDDEN + 1, np.float32))
    net.inputs[:, -6, HIDDEN:2 * HIDDEN] = 1  # memories start by keeping what they hold
    net.verdict[:-1] = rng.normal(0, 0.2, 2 * HIDDEN)
    moments, step = [(np.zeros_like(w), np.zeros_like(w)) for w in net], 0
    for epoch in range(epochs):
        order = sorted(range(len(pages)), key=lambda i: len(pages[i][1]) + rng.integers(0, 8))
        parts = [order[i:i + batch] for i in range(0, len(order), batch)]
        for part in (parts[i] for i in rng.permutation(len(parts))):
            sizes = [len(pages[i][1]) for i in part]
            x, y = (np.concatenate([pages[i][k] for i in part]) for k in (0, 1))
            # Names are hidden now and then, so that words, lengths and neighbours have to do as well.
            x = x * np.where(np.arange(INPUTS) < NAMES, rng.random((len(x), INPUTS)) > 0.15, 1).astype(np.float32)
            rows, runs = laid_out(sizes), []
            inside = np.arange(len(rows[0]))[:, None] < np.array(sizes)
            both = np.zeros((len(x), 2 * HIDDEN + 1), np.float32)
            both[:, -1] = 1
            for way in (0, 1):
                out, kept = remember((x @ net.inputs[way])[rows[way]], net.recurrent[way], True)
                both[rows[way][inside], way * HIDDEN:(way + 1) * HIDDEN] = out[inside]
                runs.append(kept)
            error = (sigmoid(both @ net.verdict) - y) / len(y)
            slopes = [np.empty_like(net.inputs), np.empty_like(net.recurrent), both.T @ error]
            for way in (0, 1):
                out = np.zeros((*rows[way].shape, HIDDEN), np.float32)
                out[inside] = error[rows[way][inside]][:, None] * net.verdict[way * HIDDEN:(way + 1) * HIDDEN]
                back, slopes[1][way] = unlearn(out, net.recurrent[way], runs[way])
                gathered = np.zeros((len(x), 4 * HIDDEN), np.float32)
                gathered[rows[way][inside]] = back[inside]
                slopes[0][way] = x.T @ gathered
            step += 1
            for weights, slope, (m, v) in zip(net, slopes, moments):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope ** 2 - v)
                weights -= 0.008 * 0.6 ** epoch * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


#: Names that sites give to the part of a page that holds its article.
ARTICLE_NAMES = """article; main; main content; content; post; post content; post body; entry; entry content; article body;
article content; story; story body; page content; body text; text; blog post; news item; prose; rich text; single""".split("; ")
#: Parts of a page that are not its article: names that sites give them, and texts that they often hold.
FURNITURE = {
    "menu": ("nav; menu; main menu; navigation; navbar; nav links; breadcrumb; breadcrumbs; topbar; tabs; pagination",
             "Home; About us; Contact; News; Products; Services; Blog; Shop; Sign in; Log in; Menu; Next; Previous; Help; "
             "Startseite; Kontakt; Accueil; Inicio; Contacto; Sports; World; Business; Skip to content"),
    "header": ("header; site header; masthead; page header; branding; logo; top; hero",
               "The Daily Example; Example News; Your trusted source since 1999; Search; My account; Cart; English"),
    "footer": ("footer; site footer; page footer; colophon; copyright; legal; bottom; footer links",
               "© 2024 Example Ltd. All rights reserved.; Privacy policy; Terms of use; Imprint; Impressum; Datenschutz; "
               "Mentions légales; Aviso legal; Powered by Example; Sitemap; Contact us; Copyright Example"),
    "sidebar": ("aside; sidebar; side bar; widget; widget area; related; related posts; recommended; popular; trending; tags; "
                "more stories; author bio; secondary; rail",
                "Related articles; Most read; You may also like; Read more; Recent posts; Archives; Categories; Tags; "
                "About the author; Popular this week; Recommended for you; Mehr zum Thema; À lire aussi; Te puede interesar"),
    "notice": ("cookie; cookie banner; cookie notice; cookie consent; consent; notice; alert; gdpr; modal; popup; overlay; "
               "message; privacy notice; paywall",
               "We use cookies to improve your experience on our site.; Accept all; Reject; Manage preferences; "
               "This site uses cookies. By continuing you agree to our policy.; Your browser is out of date.; Got it; "
               "Wir verwenden Cookies.; Nous utilisons des cookies.; Utilizamos cookies.; You have 3 free articles left."),
    "advert": ("ad; ads; ad slot; advert; advertisement; sponsored; promo; promotion; banner; banner ad; adsense; partner; offer",
               "Advertisement; Sponsored; Buy now and save 50%!; Special offer: order today; Anzeige; Publicité; Publicidad; "
               "Limited time deal; Free shipping on all orders; Click here; Try it free for 30 days"),
    "form": ("form; newsletter; subscribe; signup; sign up; login; search; search form; contact form; survey; poll",
             "Subscribe to our newsletter; Enter your email address; Sign up; Your name; Password; Submit; Send; "
             "Get the latest news in your inbox.; Search this site; Remember me; Forgot your password?"),
    "share": ("share; social; social links; share buttons; follow; tools; meta links; print",
              "Share; Tweet; Share on social media; Print; Email this; Follow us; Copy link; Save for later; Teilen; Partager"),
    "comments": ("comments; comment; comment list; comment body; comments area; discussion; replies; reply; respond; responses; "
                 "reader comments; user comments; reviews; thread",
                 "Comments; 3 comments; Leave a reply; Reply; Report; Great article, thanks for sharing!; I disagree with this.; "
                 "Anonymous says:; Load more comments; Kommentare; Commentaires; Comentarios; Posted by a reader; 2 hours ago; "
                 "First!; Thank you, this helped me a lot."),
}
TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form", "comments": "section"}


def new_layout(prose: list[str], rng: random.Random) -> list[Block]:
    """A page made from texts of real ones: an article, with furniture before, inside and after it."""
    page: list[Block] = []
    outer = [rng.choice(["div", "section", "div wrapper", "div container", "div row", "div page", "div site"])
             for _ in range(rng.randrange(0, 4))]
    outer = ["html", "body", *outer]

    def own_name() -> list[str]:
        """At times a name that only this site uses."""
        return ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randrange(1, 6)))] if rng.random() < 0.3 else []

    def add(path: list[str], text: str, linked: float, main: bool) -> None:
        page.append(Block(frozenset(NAME_SLOTS[w] for part in path for w in part.split()), " ".join(text.split()) or "-", linked, main))

    def passage() -> str:
        text = prose[rng.randrange(len(prose))]
        some = text.split()
        if rng.random() < 0.4:
            begin = rng.randrange(len(some))
            text = " ".join(some[begin:begin + rng.randrange(3, 40)])
        return text

    def furniture(kind: str, around: list[str]) -> None:
        names, texts = (x.split("; ") for x in FURNITURE[kind])
        tag = TAGS.get(kind, "div") if rng.random() < 0.5 else "div"
        path = [*around, tag, rng.choice(names)] if tag == "div" or rng.random() < 0.6 else [*around, tag]
        path += own_name()
        linked = kind in ("menu", "share") or kind in ("footer", "sidebar") and rng.random() < 0.6
        if rng.random() < 0.2:
            add([*path, rng.choice(["h2", "h3", "h4", "div title"])], rng.choice(texts), 0, False)
        for _ in range(rng.randrange(1, 9 if kind in ("menu", "sidebar", "comments") else 4)):
            leaf = "ul li" if linked else rng.choice(["p", "div", "", "li", "p", "article comment" if kind == "comments" else "p"])
            own = rng.random() < (0.7 if kind == "comments" else 0.3)
            text = passage() if own else rng.choice(texts)
            text = " ".join(text.split()[:rng.randrange(1, 6)]) if linked and own else text
            add([*path, leaf], text, float(linked), False)

    for kind in rng.sample(["notice", "header", "menu", "menu", "advert", "sidebar", "form"], rng.randrange(0, 6)):
        furniture(kind, outer)
    tag = rng.choice(["div", "div", "article", "main", "main article", "section", "td"])
    inner = [*outer, *tag.split(), *own_name()]
    if rng.random() < 0.7:
        inner.append(rng.choice(ARTICLE_NAMES))
    if rng.random() < 0.8:
        add([*inner, rng.choice(["h1", "h1", "header h1", "h2", "h1 title"])], " ".join(passage().split()[:rng.randrange(2, 14)]), 0, True)
    for _ in range(rng.choice([1, 2, 4, 8, 16, 30])):
        leaf = rng.choice(["p"] * 12 + ["h2", "h3", "ul li", "ol li", "blockquote", "blockquote p", "", "div", "pre", "table tr td", "figure figcaption"])
        add([*inner, leaf], passage(), float(rng.random() < 0.05), True)
        if rng.random() < 0.06:
            furniture(rng.choice(["advert", "share", "form", "sidebar", "notice"]), inner)
    if rng.random() < 0.3:
        furniture(rng.choice(["share", "sidebar", "comments"]), inner)
    for kind in [k for k in ("share", "comments", "sidebar", "advert", "form", "footer", "notice") if rng.random() < 0.45]:
        furniture(kind, outer)
    return page


def learn_layouts(pages: DataFrame, sample: int = 300, layouts: int = 2000, longest: int = 200_000) -> Network:
    """A network for these pages, from about ``sample`` of them (none longer than ``longest`` characters) and
    ``layouts`` new arrangements of their texts."""
    count = pages.count()
    share = F.pmod(F.xxhash64("html"), F.lit(1_000_000_007)) / 1_000_000_007
    chosen = pages.where((F.length("html") <= longest) & (share < sample / max(count, 1))).select("html").limit(2 * sample)
    known = [blocks(row["html"]) for row in chosen.collect()]
    rng, words = random.Random(3), Slots(WORDS)
    prose = sorted({b.text for page in known for b in page if b.main is not False and len(b.text) >= 40})
    if not prose:
        prose = sorted(t for _, texts in FURNITURE.values() for t in texts.split("; ") if len(t) >= 20)
    marked = [[b._replace(main=bool(b.main)) for b in page] for page in known if any(b.main for b in page)]
    made = [new_layout(prose, rng) for _ in range(layouts)]
    # A long page teaches with a stretch of its blocks, so that no batch grows with it.
    made += [page[begin:begin + 80] for page in marked for begin in [rng.randrange(max(1, len(page) - 79))]]
    return train([(features(page, words), np.array([b.main for b in page], np.float32)) for page in made])


def main_texts(pages: list[str], net: Network, words: Slots, together: int = 4000) -> list[str]:
    """The article of each page: its blocks in order, with an empty line between them. Pages of similar length are read
    side by side, about ``together`` blocks at a time."""
    found, texts = [blocks(page) for page in pages], [""] * len(pages)
    order, run = sorted((i for i, page in enumerate(found) if page), key=lambda i: len(found[i])), []
    for i in order:
        run.append(i)
        if i == order[-1] or len(run) * len(found[i]) >= together:
            odds = judge(np.concatenate([features(found[j], words) for j in run]), [len(found[j]) for j in run], net)
            for j in run:
                texts[j] = "\n\n".join(b.text for b, odd in zip(found[j], odds) if odd > 0)
                odds = odds[len(found[j]):]
            run = []
    return texts


def extract_main_text(pages: DataFrame, net: Network, column: str = "text") -> DataFrame:
    """The pages with ``column``: the main text of their ``html``, which replaces a column of that name. Null and empty
    pages, and pages without an article, have an empty text. Repeated pages stay and get equal texts."""
    shared = pages.sparkSession.sparkContext.broadcast(net)

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = Slots(WORDS)
        for batch in batches:
            yield pd.Series([text for part in slices(batch) for text in main_texts(part, shared.value, words)], dtype=object)

    return pages.withColumn(column, F.pandas_udf(extract, "string")(F.col("html")))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, learn_layouts(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
