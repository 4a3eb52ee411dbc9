"""Naive single-machine reference implementations used to verify the Spark jobs."""

import gzip
import io
import math
import re
import tarfile
import unicodedata
from collections import Counter
from datetime import datetime, timezone
from itertools import groupby, pairwise

import numpy as np

from tests.support import group_rows, table

BANNER = '<p align="center">Chat Origin:'
NAMED_ENTITY_TAGS = {"PERSON", "ORGANIZATION", "LOCATION", "MISC"}


def is_space(character):
    return character.isspace() and character not in "\x1c\x1d\x1e\x1f"


def is_word_char(character):
    return unicodedata.category(character).startswith(("L", "M", "Nd"))


def is_capitalised(token):
    return token != "" and unicodedata.category(token[0]) == "Lu"


def turns(chat):
    """Parse a chat into ``(party, name, text, turn_id, reply_to)`` tuples, one per turn."""
    result = []
    for segment in re.split(r"(?=\[(?:Agent|User) *\()", chat or "")[1:]:
        marker_end = re.search(r"\) *\]#", segment)
        if marker_end:
            party, name = segment[1 : marker_end.start()].split("(", 1)
            text = segment[marker_end.end() :].split("[")[0].strip(" ")
            result.append(
                (party.strip(), name.lstrip(" "), text, len(result) + 1, len(result))
            )
    return result


def tokens(text):
    """Tokenize text into ``(token, offset)`` pairs."""
    result, in_word = [], False
    for i, character in enumerate(text or ""):
        between_digits = (
            text[max(i - 1, 0)].isdecimal() and text[i + 1 : i + 2].isdecimal()
        )
        is_word_part = is_word_char(character) or (character in ".," and between_digits)
        if is_word_part and in_word:
            result[-1] = (result[-1][0] + character, result[-1][1])
        elif not is_space(character):
            result.append((character, i))
        in_word = is_word_part
    return result


def sentences(text):
    """Split text into ``(sentence, offset)`` pairs."""

    def follows_honorific(end):
        start = end
        while start and is_word_char(text[start - 1]):
            start -= 1
        return text[start : end + 1] in ("Mr.", "Mrs.", "Ms.", "Dr.")

    candidate_ends = [
        i for i in range(len(text) - 1) if text[i] in ".!?" and is_space(text[i + 1])
    ]
    boundaries = [
        0,
        *(end + 1 for end in candidate_ends if not follows_honorific(end)),
        len(text),
    ]
    non_space_indices = (
        [i for i in range(*span) if not is_space(text[i])]
        for span in pairwise(boundaries)
    )
    return [
        (text[indices[0] : indices[-1] + 1], indices[0])
        for indices in non_space_indices
        if indices
    ]


class Annotator:
    """Rule-based annotator backed by the stopword, lexicon and gazetteer tables in ``data_dir``."""

    def __init__(self, data_dir):
        self.stop_words = {row.word for row in table(data_dir, "stopwords")}
        self.folded_stop_words = {word.lower() for word in self.stop_words}
        self.entries = group_rows(table(data_dir, "lexicon"), lambda row: row.word)
        self.phrases = group_rows(
            (row for row in table(data_dir, "gazetteer") if row.tag is not None),
            lambda row: tuple(token.lower() for token, _ in tokens(row.phrase)),
        )
        self.longest_phrase = max(map(len, self.phrases), default=0)

    def pos_tag(self, token):
        lexicon_tags = [
            row.tag
            for row in self.entries.get(token.lower(), [])
            if row.tag is not None
        ]
        rules = [
            (token[:1].isdecimal(), "CD"),
            (not token[:1].isalpha(), "SYM"),
            (is_capitalised(token), "NNP"),
            (token.endswith("ing"), "VBG"),
            (token.endswith("ed"), "VBD"),
            (token.endswith("ly"), "RB"),
            (token.endswith("s"), "NNS"),
        ]
        return (
            min(lexicon_tags)
            if lexicon_tags
            else next((tag for matches, tag in rules if matches), "NN")
        )

    def lemma(self, token):
        word = token.lower()
        lexicon_lemmas = [
            row.lemma for row in self.entries.get(word, []) if row.lemma is not None
        ]
        if lexicon_lemmas or is_capitalised(token):
            return min(lexicon_lemmas, default=token)
        return (
            word.removesuffix("s")
            if len(word) > 3 and not word.endswith("ss")
            else word
        )

    def ner_tags(self, words):
        lowercased = [word.lower() for word in words]
        tags = [None] * len(words)
        for length in range(self.longest_phrase, 0, -1):
            for start in range(len(words) - length + 1):
                rows = self.phrases.get(tuple(lowercased[start : start + length]))
                for i in range(start, start + length) if rows else ():
                    tags[i] = (
                        min(row.tag for row in rows) if tags[i] is None else tags[i]
                    )
        for i, (prev_word, word, next_word) in enumerate(
            zip(["", *words], words, [*words[1:], ""])
        ):
            if tags[i] is None and word[0].isdecimal():
                tags[i] = "MONEY" if prev_word == "$" else "NUMBER"
            elif tags[i] is None:
                tags[i] = "MONEY" if word == "$" and next_word[:1].isdecimal() else "O"
        return tags

    def annotate(self, trans_id, chat):
        """Return a ten-column annotated row for each sentence in a transcript."""
        rows = []
        for _, _, text, turn_id, _ in turns(chat) if trans_id is not None else []:
            spans = [] if BANNER in text else sentences(text)
            for index, (sentence, start) in enumerate(spans, 1):
                words, offsets = zip(*tokens(sentence))
                annotations = list(map(self.lemma, words)), list(
                    map(self.pos_tag, words)
                )
                arrays = (
                    words,
                    *annotations,
                    self.ner_tags(words),
                    [start + offset for offset in offsets],
                )
                rows.append(
                    (f"{trans_id}_{turn_id}", index, sentence, *arrays, None, None)
                )
        return rows

    def content_lemmas(self, text):
        plain_text = re.sub(r"<[A-Za-z/!?][^<>]*>", " ", text or "")
        lemmas = (self.lemma(token) for token, _ in tokens(plain_text))
        candidates = (lemma for lemma in lemmas if len(lemma) > 2 and lemma.isalpha())
        return [lemma.lower() for lemma in candidates if lemma not in self.stop_words]

    def content_words(self, text):
        words = (
            "".join(chars)
            for is_alpha, chars in groupby(text.lower(), str.isalpha)
            if is_alpha
        )
        return [
            word
            for word in words
            if len(word) >= 4 and word not in self.folded_stop_words
        ]

    def chat_words(self, chat, party=None):
        turn_texts = (
            text for speaker, _, text, _, _ in turns(chat) if party in (None, speaker)
        )
        return [word for text in turn_texts for word in self.content_words(text)]


def count_sentence_totals(rows):
    """Count the sentences, tokens and entity tokens in rows from :meth:`Annotator.annotate`."""
    tags = [tag for row in rows for tag in row[6]]
    return len(rows), len(tags), sum(tag != "O" for tag in tags)


def documents(data_dir, layout):
    """Return ``(line_id, id, text)`` tuples for the transcripts, faqs, adhoc or strict layout."""
    table_name = {"transcripts": "transcript_lines", "faqs": "faq_lines"}.get(
        layout, "adhoc_lines"
    )
    result = []
    for line_id, _, line in sorted(table(data_dir, table_name)):
        line = line.decode(errors="ignore") if isinstance(line, bytes) else line
        fields = line.rstrip("\t").split("\t")
        text = "".join(fields[4:5] if layout == "transcripts" else fields[1:2])
        if layout == "faqs":
            if len(fields) == 3:
                result.append((line_id, fields[0], " >>> ".join(fields[1:])))
        elif fields[0] and text and (layout != "strict" or len(fields) == 2):
            result.append((line_id, fields[0], text))
    return result


def load_note_words(data_dir):
    """Return the case notes parsed with the strict layout, and the content words of each."""
    annotator = Annotator(data_dir)
    notes = documents(data_dir, "strict")
    return notes, [annotator.content_words(text) for *_, text in notes]


def unescape(field):
    control_chars = dict(zip("tnrbfv", "\t\n\r\b\f\v"))
    if field == "\\N":
        return None
    return re.sub(
        r"(?s)\\(.)", lambda match: control_chars.get(match[1], match[1]), field
    )


def transcript_line(raw):
    """Parse a raw line into a transcript row, or return the reason it is invalid."""
    line = raw.decode(errors="ignore")
    if not line.strip(" "):
        return "blank"
    if line.count("\t") != 4:
        return "bad_fields"
    key, date, *texts = map(unescape, line.split("\t"))
    if key is not None and not re.fullmatch(
        r"(?ai)[0-9a-f]{8}(-[0-9a-f]{4}){4}[0-9a-f]{8}", key
    ):
        return "bad_id"
    if date is not None:
        pattern = r"(?a)\d{4}-\d\d-\d\d[ T](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:\d\d)?)?"
        try:
            date = datetime.fromisoformat(date if re.fullmatch(pattern, date) else "")
        except ValueError:
            return "bad_chat_date"
        date = date if date.tzinfo else date.replace(tzinfo=timezone.utc)
    return key and key.lower(), date, *texts


def read_archive_lines(name, content):
    """Return the lines of the member matching the archive name; ``None`` if missing or unreadable."""
    member_name = name.removesuffix(".tar.gz")
    try:
        tar = tarfile.open(fileobj=io.BytesIO(gzip.decompress(content)), mode="r:")
        members = [
            m
            for m in tar.getmembers()
            if m.isfile() and m.name in (member_name, f"./{member_name}")
        ]
    except (OSError, EOFError, tarfile.TarError):
        return None
    return re.split(rb"\r?\n", tar.extractfile(members[-1]).read()) if members else None


def validate_transcripts(data_dir, archived=False):
    """Return ``(file name, row or error)`` pairs for plain files, or for archives with no plain copy."""
    lines = table(data_dir, "transcript_lines")
    if not archived:
        return [(line.file_name, transcript_line(line.raw_line)) for line in lines]
    duplicate_archives = {f"{line.file_name}.tar.gz" for line in lines}
    results = []
    for name, content in table(data_dir, "transcript_archives"):
        if name not in duplicate_archives:
            raw = read_archive_lines(name, content)
            rows = ["broken"] if raw is None else map(transcript_line, raw)
            results += [(name, row) for row in rows]
    return results


def loaded(results):
    """Return the successfully parsed rows from line validation results."""
    return [row for _, row in results if isinstance(row, tuple)]


def _parse_list_elements(text):
    if text[:1] != "{" or text[-1:] != "}":
        raise ValueError(text)
    elements = []
    remaining = "" if text == "{}" else text[1:-1] + ","
    while remaining:
        match = re.match(r'(?s)(?:"((?:[^"\\]|\\.)*)"|([^"{},\\]+)),', remaining)
        if not match:
            raise ValueError(text)
        if match[2] is None:
            elements.append(re.sub(r"(?s)\\(.)", r"\1", match[1]))
        else:
            elements.append(None if match[2].lower() == "null" else match[2])
        remaining = remaining[match.end() :]
    return elements


def _parse_integer(text):
    if text is not None and not (
        re.fullmatch("-?[0-9]+", text) and -(2**31) <= int(text) < 2**31
    ):
        raise ValueError(text)
    return text and int(text)


def parse_sentence_line(line):
    """Parse a line into a sentence row, or return ``blank`` or ``rejected``."""
    if not line.strip(" "):
        return "blank"
    try:
        doc_id, index, text, *arrays = map(unescape, line.split("\t"))
        *tags, offsets, types, heads = (
            x if x is None else tuple(_parse_list_elements(x)) for x in arrays
        )
        offsets, heads = (
            numbers and tuple(map(_parse_integer, numbers))
            for numbers in (offsets, heads)
        )
        row = (doc_id, _parse_integer(index), text, *tags, offsets, types, heads)
    except ValueError:
        return "rejected"
    return row if len(row) == 10 else "rejected"


def find_path_to_root(heads, token):
    """Return the positions on the path from a token to the root, or ``None`` if it is unreachable."""
    path = [token]
    while heads[path[-1] - 1] != 0:
        path.append(heads[path[-1] - 1])
        if len(path) > len(heads) or not 1 <= path[-1] <= len(heads):
            return None
    return path


def is_well_formed(row):
    arrays = row[3:]
    if (
        None in row
        or not row.tokens
        or any(None in x or len(x) != len(row.tokens) for x in arrays)
    ):
        return False
    relative_offsets = [offset - row.doc_offsets[0] for offset in row.doc_offsets]
    return (
        all(
            start >= 0 and row.sentence_text.startswith(x, start)
            for x, start in zip(row.tokens, relative_offsets)
        )
        and row.dep_tokens.count(0) == 1
        and all(
            find_path_to_root(row.dep_tokens, i + 1) for i in range(len(row.tokens))
        )
    )


def names(row):
    """Return ``(first, last, type, text)`` for each named entity mention in a sentence."""
    arrays = row.tokens, row.ner_tags
    if (
        None in (*row[:2], *arrays)
        or len(arrays[0]) != len(arrays[1])
        or None in arrays[0] + arrays[1]
    ):
        return []
    mentions = []
    for tag, group in groupby(range(len(row.tokens)), row.ner_tags.__getitem__):
        indices = list(group)
        if tag in NAMED_ENTITY_TAGS:
            text = " ".join(row.tokens[i] for i in indices)
            mentions.append((indices[0] + 1, indices[-1] + 1, tag, text))
    return mentions


def vocabulary(term_lists, size, min_doc_freq):
    """Return the vocabulary terms, most frequent first, and their inverse document frequencies."""
    term_freq = Counter(term for terms in term_lists for term in terms)
    doc_freq = Counter(term for terms in term_lists for term in set(terms))
    eligible = (term for term in term_freq if doc_freq[term] >= min_doc_freq)
    terms = sorted(eligible, key=lambda term: (-term_freq[term], term))[:size]
    return terms, np.array(
        [math.log((len(term_lists) + 1) / (doc_freq[term] + 1)) for term in terms]
    )


def build_count_matrix(term_lists, terms):
    term_index = {term: i for i, term in enumerate(terms)}
    counts = np.zeros((len(term_lists), len(terms)))
    for row, doc_terms in zip(counts, term_lists):
        np.add.at(
            row, [term_index[term] for term in doc_terms if term in term_index], 1
        )
    return counts


class DenseConceptModel:
    """LSA model computed by a dense SVD of the TF-IDF matrix of all documents in one layout."""

    def __init__(self, data_dir, layout):
        self.annotator = Annotator(data_dir)
        self.documents = documents(data_dir, layout)
        lemmas = [self.annotator.content_lemmas(text) for *_, text in self.documents]
        self.terms, self.idf = vocabulary(lemmas, 2000, 2)
        matrix = build_count_matrix(lemmas, self.terms) * self.idf
        _, sigmas, components = np.linalg.svd(matrix, full_matrices=False)
        self.sigmas = sigmas[sigmas > 1e-6 * sigmas.max(initial=0)][:100]
        components = components[: len(self.sigmas)]
        for component in components:
            component *= np.sign(component[np.abs(component).round(6).argmax()])
        self.weights = components.T
        self.vectors = matrix @ self.weights

    def counts(self, texts):
        return build_count_matrix(
            [self.annotator.content_lemmas(text) for text in texts], self.terms
        )

    def project(self, texts):
        return self.counts(texts) * self.idf @ self.weights

    def top_terms(self):
        return [
            (concept, rank, self.terms[i], weights[i])
            for concept, weights in enumerate(self.weights.T[:10])
            for rank, i in enumerate(top_n_indices(weights, 10, decimals=6), 1)
        ]


def top_n_indices(values, n, decimals):
    """Return the indices of the ``n`` largest rounded values, breaking ties by lowest index."""
    return sorted(range(len(values)), key=lambda i: -round(float(values[i]), decimals))[
        :n
    ]


def directions(vectors):
    """Return the indices of the vectors with a norm of at least 1e-6, and their unit vectors."""
    norms = np.linalg.norm(vectors, axis=1)
    nonzero_indices = np.flatnonzero(norms >= 1e-6)
    return nonzero_indices, vectors[nonzero_indices] / norms[nonzero_indices, None]
