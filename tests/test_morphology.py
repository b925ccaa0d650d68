"""Test Japanese morphological analysis. The sentences and the small dictionary are synthetic."""

import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.builders import rows, write_table
from viewtide.operators.morphology import add_morphemes, add_words
from viewtide.sources.tables import read_table

# Written and tagged by hand, independently of the dictionary. Each line is a sentence followed by its nouns.
TAGGED_SENTENCES = """
気持ちが伝わる歌声 気持ち 歌声
踊りと振り付けが最高 踊り 振り付け 最高
思い出の曲です 思い出 曲
楽しみにしています 楽しみ
今日の動画もおもしろかった 今日 動画
この曲を聴くと涙が出ます 曲 涙
毎朝この歌で元気をもらっています 毎朝 歌 元気
ピアノの音がとてもきれいです ピアノ 音
新しい衣装がかわいい 衣装
次のライブに行きたいです 次 ライブ
友達と何度も見ました 友達 何度
声が優しくて好きです 声
歌詞の意味を考えてしまう 歌詞 意味
夜中に聴くと泣ける 夜中
最初から最後まで笑いました 最初 最後
編集が丁寧で見やすい 編集
子どもも一緒に踊っています 子ども 一緒
雨の日にぴったりの曲ですね 雨 日 曲
ギターの練習を始めました ギター 練習
みんなの笑顔に癒やされる 笑顔
仕事の疲れが吹き飛んだ 仕事 疲れ
サビの高音がすごい サビ 高音
料理の動画をもっと見たい 料理 動画
昨日の配信は楽しかったです 昨日 配信
猫が画面を見ています 猫 画面
背景の絵が美しい 背景 絵
来週の投稿を待っています 来週 投稿
母にもこの歌を教えました 母 歌
ハモリが本当に上手 ハモリ
電車の中で笑ってしまった 電車 中
夏の終わりを感じる曲 夏 終わり 曲
お誕生日おめでとうございます 誕生日
続きが早く見たいです 続き
学校の帰りにいつも聴いています 学校 帰り
3回も泣きました 3 回
ダンスの動きがそろっている ダンス 動き
静かな雰囲気が好き 雰囲気
勉強しながら聴いています 勉強
ごはんがおいしそう ごはん
物語の始まりみたいな音楽 物語 始まり 音楽
応援しています 応援
兄がこのチャンネルを教えてくれた 兄 チャンネル
映像と歌がよく合っている 映像 歌
笑い声が聞こえてうれしい 笑い声
明日もがんばります 明日
海の景色がきれいでした 海 景色
心に響く言葉をありがとう 心 言葉
いぬとねこが仲良しですね いぬ ねこ 仲良し
コメントを読むのも楽しい コメント
冬の朝に聴きたい 冬 朝
話し方がやさしい 話し方
祭りの夜を思い出しました 祭り 夜
""".strip()

# Hand-tagged in the same way, with many verbs and adjectives that are out of vocabulary for a small dictionary.
ADDITIONAL_TAGGED_SENTENCES = """
風が窓を揺らしている 風 窓
弟が自転車を磨いています 弟 自転車
川で魚を釣りました 川 魚
狭い部屋に本を並べた 部屋 本
駅まで急いで走った 駅
祖母が手紙を書いてくれた 祖母 手紙
温かいスープを飲みたい スープ
星が空に輝いている 星 空
先生が質問に答えました 先生 質問
重い荷物を運びます 荷物
犬が庭で眠っている 犬 庭
古い写真を探しています 写真
雪が屋根に積もった 雪 屋根
鋭い指摘に驚きました 指摘
朝の光がまぶしい 朝 光
橋を渡って公園に着いた 橋 公園
甘い香りが漂う 香り
兄と将棋を指した 兄 将棋
ドアの鍵を閉めました ドア 鍵
夢を追いかけてほしい 夢
舞台の幕が開いた 舞台 幕
涼しい夜に散歩をします 夜 散歩
靴の紐を結んだ 靴 紐
名前を呼ばれてうれしかった 名前
苦いコーヒーが飲めない コーヒー
花の種を植えました 花 種
""".strip()


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "id int, text string")


def dictionary(spark, data_dir):
    return read_table(spark, data_dir, "word_forms"), read_table(
        spark, data_dir, "word_links"
    )


def entries(forms, links):
    return {
        "word_forms": [
            dict(zip(["surface", "pos", "link_class", "cost"], form)) for form in forms
        ],
        "word_links": [
            {"left_class": a, "right_class": b, "cost": cost}
            for (a, b), cost in links.items()
        ],
    }


@pytest.mark.parametrize(
    "lines",
    [TAGGED_SENTENCES, ADDITIONAL_TAGGED_SENTENCES],
    ids=["comments", "everyday"],
)
def test_noun_extraction_meets_precision_and_recall_thresholds(spark, samples, lines):
    sentences = [line.split() for line in lines.splitlines()]
    tokenized_df = add_words(
        texts(spark, (text for text, *_ in sentences)),
        *dictionary(spark, str(samples / "sf0.01")),
    )
    actual = Counter(
        (sentence_id, noun)
        for sentence_id, nouns in rows(tokenized_df, "id", "tokens")
        for noun in nouns
    )
    expected = Counter(
        (sentence_id, noun)
        for sentence_id, (_, *nouns) in enumerate(sentences)
        for noun in nouns
    )
    precision, recall = (
        (actual & expected).total() / counts.total() for counts in (actual, expected)
    )
    assert precision >= 0.9 and recall >= 0.95, (
        precision,
        recall,
        actual - expected,
        expected - actual,
    )


def test_selects_minimum_cost_segmentation(spark, tables):
    rng, classes = random.Random(0), ["a", "b", "c"]
    surfaces = [
        "あ",
        "い",
        *("".join(rng.choices("あい", k=rng.randint(1, 4))) for _ in range(20)),
    ]
    forms = [
        (surface, str(n), rng.choice(classes), rng.randrange(300))
        for n, surface in enumerate(surfaces)
    ]
    links = {
        (left, right): rng.randrange(300)
        for left in [*classes, "edge"]
        for right in [*classes, "edge"]
    }

    @cache
    def min_cost(suffix, prev_class):
        candidates = [form for form in forms if suffix.startswith(form[0])]
        costs = (
            links[prev_class, link_class]
            + cost
            + min_cost(suffix[len(word) :], link_class)
            for word, _, link_class, cost in candidates
        )
        return min(costs, default=links[prev_class, "edge"])

    sentences = ["".join(rng.choices("あい", k=length)) for length in range(1, 60)]
    tokenized_df = add_morphemes(
        texts(spark, sentences), *dictionary(spark, tables(**entries(forms, links)))
    )
    for text, form_ids in rows(tokenized_df, "text", "morphemes.pos"):
        words, _, link_classes, costs = zip(
            *(forms[int(form_id)] for form_id in form_ids)
        )
        assert "".join(words) == text
        assert sum(costs) + sum(
            map(links.get, zip(["edge", *link_classes], [*link_classes, "edge"]))
        ) == min_cost(text, "edge")


def test_morphemes_concatenate_to_original_text(spark, samples):
    rng = random.Random(7)
    edge_cases = [
        None,
        "",
        "",
        "あ" * 12_000,
        "歌" * 12_000,
        "ｶﾜ😊é\r\n한글 ２周年々ーQ&A𠮷\x00",
    ]
    edge_cases += [
        "".join(rng.choices("歌見のですまいたっカー3aｗ 、", k=40)) for _ in range(200)
    ]
    tokenized_df = add_morphemes(
        texts(spark, edge_cases), *dictionary(spark, str(samples / "sf0.01"))
    )
    assert [
        "".join(words) for _, words in rows(tokenized_df, "id", "morphemes.surface")
    ] == [text or "" for text in edge_cases]


def test_single_script_run_is_one_token_at_any_length(spark, samples):
    words = [
        "スーパーウルトラハイパーミラクルロマンティックスペシャルデラックスアップデートー",
        "ヌポ" * 25_000,
        "x1" * 5000,
    ]
    tokenized_df = add_words(
        texts(spark, (f"{word}が最高" for word in words)),
        *dictionary(spark, str(samples / "sf0.01")),
    )
    assert [nouns[0] for _, nouns in rows(tokenized_df, "id", "tokens")] == words


def test_scales_to_million_links_and_many_shared_prefixes(spark):
    def link_cost(left, right):
        return (left * 37 + right * 101) % 997

    def to_class_name(class_id):
        return F.when(class_id == 0, "edge").otherwise(class_id.cast("string"))

    id_col = F.col("id")
    left = F.floor(id_col / 1000)
    right = id_col % 1000
    links = spark.range(10**6).select(
        to_class_name(left), to_class_name(right), link_cost(left, right) / 10
    )
    surface = F.translate(F.substr(F.bin(id_col), F.lit(2)), "01", "あい")
    forms = spark.range(2, 2**17).select(
        surface, id_col.cast("string"), to_class_name(1 + id_col % 999), id_col % 83
    )
    links = links.toDF("left_class", "right_class", "cost").withColumn(
        "cost", F.col("cost").cast("int")
    )

    @cache
    def min_cost(bits, prev_class):
        candidates = (
            (int(f"1{bits[:length]}", 2), bits[length:])
            for length in range(1, min(16, len(bits)) + 1)
        )
        costs = (
            link_cost(prev_class, 1 + n % 999) // 10
            + n % 83
            + min_cost(suffix, 1 + n % 999)
            for n, suffix in candidates
        )
        return min(costs, default=link_cost(prev_class, 0) // 10)

    rng = random.Random(1)
    sentences = ["".join(rng.choices("01", k=length)) for length in (1, 17, 40, 90)]
    texts_df = texts(
        spark, (bits.translate(str.maketrans("01", "あい")) for bits in sentences)
    )
    tokenized_df = add_morphemes(
        texts_df, forms.toDF("surface", "pos", "link_class", "cost"), links
    )
    for sentence_id, pos_tags in rows(tokenized_df, "id", "morphemes.pos"):
        form_ids = list(map(int, pos_tags))
        classes = [0, *(1 + n % 999 for n in form_ids), 0]
        assert "".join(f"{n:b}"[1:] for n in form_ids) == sentences[sentence_id]
        costs = [
            *(n % 83 for n in form_ids),
            *(link_cost(*pair) // 10 for pair in zip(classes, classes[1:])),
        ]
        assert sum(costs) == min_cost(sentences[sentence_id], 0)


def test_out_of_vocabulary_verb_is_recognised_by_known_suffix(spark, tables):
    forms = [
        ("書き", "動詞", "stem", 300),
        ("ます", "助動詞", "end", 0),
        ("が", "助詞", "case", 0),
        ("泳が", "動詞", "not", 300),
    ]
    links = {("stem", "end"): 0, ("unknown", "case"): 0}
    tokenized_df = add_morphemes(
        texts(spark, ["鳥が鳴きます"]),
        *dictionary(spark, tables(**entries(forms, links))),
    )
    assert tokenized_df.first().morphemes == [
        ("鳥", "名詞"),
        ("が", "助詞"),
        ("鳴き", "動詞"),
        ("ます", "助動詞"),
    ]
