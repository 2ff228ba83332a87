"""Word lists for detecting person names, generating surrogates and excluding false positives."""

FEMALE, MALE, UNKNOWN = "female", "male", ""

# Common given names by script and gender, used both for detection and as surrogates for each other.
GIVEN_NAMES = {
    (
        "latin",
        FEMALE,
    ): """
        alice amelia ana anna barbara camille carmen charlotte claire claudia elena elizabeth emily
        emma fatima hannah helen isabel jane jennifer jessica julia karen laura linda lisa lucia
        maria marie mary monika nicole olivia patricia petra priya sarah sofia sophie susan
        """.split(),
    (
        "latin",
        MALE,
    ): """
        ahmed alexander andrew antonio carlos charles daniel david diego george hans henry jacques
        james javier john jorge jose joseph juan klaus louis lucas luis manuel matthew michael
        miguel mohammed nicolas oliver pablo paul pedro peter pierre richard robert thomas william
        """.split(),
    (
        "cyrillic",
        FEMALE,
    ): """
        анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия
        """.split(),
    (
        "cyrillic",
        MALE,
    ): """
        александр алексей андрей владимир дмитрий иван игорь максим михаил николай павел сергей
        """.split(),
    ("greek", FEMALE): "άννα βασιλική γεωργία δήμητρα ειρήνη ελένη μαρία σοφία".split(),
    (
        "greek",
        MALE,
    ): "ανδρέας βασίλης γιάννης γιώργος δημήτρης κώστας νίκος πέτρος".split(),
    ("arabic", FEMALE): "خديجة زينب سارة عائشة فاطمة ليلى مريم".split(),
    ("arabic", MALE): "أحمد إبراهيم حسين خالد محمد محمود مصطفى يوسف".split(),
}

NAME_POOLS = {name: pool for pool in GIVEN_NAMES.values() for name in pool}

# Fallback surrogates for given names whose gender is known only from a title.
FALLBACK_NAMES = {
    (
        "latin",
        FEMALE,
    ): """
        abigail beatrice caroline diana eleanor fiona gloria heidi irene judith katherine louise
        margaret natalie paula rebecca sandra teresa ursula victoria wendy yvonne
        """.split(),
    (
        "latin",
        MALE,
    ): """
        adam benjamin colin douglas edward frederick gregory harold isaac jonathan kenneth leonard
        martin nathan oscar philip raymond stephen timothy victor walter xavier
        """.split(),
    (
        "cyrillic",
        FEMALE,
    ): "валентина галина ксения лариса людмила марина полина".split(),
    ("cyrillic", MALE): "борис виктор григорий евгений константин олег фёдор".split(),
    ("greek", FEMALE): "αγγελική αθηνά ευαγγελία κατερίνα χριστίνα".split(),
    ("greek", MALE): "αντώνης θανάσης μιχάλης σπύρος χρήστος".split(),
    ("arabic", FEMALE): "أمينة رانيا سلمى نادية هدى ياسمين".split(),
    ("arabic", MALE): "حمزة سمير طارق عثمان كريم وليد".split(),
    ("cjk", FEMALE): "丽 娜 娟 婷 秀英 美玲 芳 静".split(),
    ("cjk", MALE): "军 刚 勇 建国 强 志明 涛 磊".split(),
}

# Titles that precede a name, keyed by the gender they imply.
TITLES = {
    FEMALE: """
        mrs ms miss lady sra srta señora señorita doña mme mlle madame frau госпожа κυρία
        السيدة الآنسة الدكتورة الأستاذة
        """.split(),
    MALE: "mr sir lord sr señor monsieur herr herrn господин κύριος السيد الدكتور الأستاذ".split(),
    UNKNOWN: "dr prof doctor professor dear".split(),
}

# Chinese, Japanese and Korean honorifics, which follow the name, keyed by the gender they imply.
HONORIFICS = {
    FEMALE: "女士 小姐 太太".split(),
    MALE: "先生 くん".split(),
    UNKNOWN: "さん 様 氏 씨".split(),
}

# The most common Chinese and Japanese family names, which precede the given name.
CJK_FAMILY_NAMES = """
    佐藤 鈴木 高橋 田中 伊藤 渡辺 山本 中村 小林 加藤 吉田 山田 佐々木 山口 松本 井上
    王 李 张 張 刘 劉 陈 陳 杨 楊 黄 赵 趙 吴 周 徐 孙 孫 胡 朱 郭 林 罗 郑 梁 宋 唐 韩 冯 邓 曹
    """.split()

# Phrases after which a single capitalised word is treated as a name.
INTRODUCTION_PHRASES = (
    "my name is",
    "signed by",
    "me llamo",
    "je m'appelle",
    "ich heiße",
    "меня зовут",
)

# Name particles, which are never replaced.
PARTICLES = (
    "al bin da de del della den der di dos du el la le ten ter van von zu".split()
)

# Words that are not person names even when capitalised, e.g. at the start of a sentence.
STOP_WORDS = set("""
    about after all also and any are as ask at be before both but by call contact for from he hello
    her here hi his how however if in is it its meet my no not of on or our please see she so thanks
    that their then there these they this to today tomorrow was we what when where which while who
    why with without yes yesterday you your
    an the el la los las le les der die das dem den des ein eine einer im
    al con de del en hola para pero por que se un una
    avec bonjour dans du elle et il mais nous par pour une
    aber auf für hallo ich ist mit nicht sie und von wir zu
    colleague colleagues customer customers friend friends madam reader readers team user
    monday tuesday wednesday thursday friday saturday sunday
    january february march july september october november december
    """.split())

# Words that mark a capitalised phrase as the name of an institution, place or document.
INSTITUTION_WORDS = set("""
    agency association attribution avenue bank city college committee commons company copyright corp
    corporation council county court department east foundation general gmbh group hospital inc
    institute international lake licence license ltd ministry museum national new north office
    policy public reserved rights river road saint san school software south state states street
    united university version west
    """.split())
