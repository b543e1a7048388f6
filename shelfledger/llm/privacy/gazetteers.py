"""Lowercase word lists used by the labelers, covering English, German, French and Spanish."""

# Common given names and surnames.
GIVEN_NAMES = """
    alice ana andrea andreas anna anne antonio barbara bob camille carlos carmen carol catherine charles claire
    daniel david elena elizabeth emily emma francisco françois george hans helen isabel isabelle jacques james jane
    javier jean jennifer jessica john jorge josé joseph juan julia jürgen karen klaus laura linda lisa louis lucía
    luis lukas manuel margaret maria maría marie mark martin mary matthew michael michel miguel monika nancy
    nathalie nicolas olivia pablo patricia paul pedro peter petra philippe pierre richard robert sabine sarah sophie
    stefan susan thomas ursula william wolfgang
""".split()
SURNAMES = """
    anderson bauer becker bernard brown clark davis díaz doe dubois dupont durand fernández fischer garcia garcía
    gómez gonzález harris hernández hoffmann jackson johnson jones koch laurent lee lefebvre leroy lewis lópez
    martin martínez meyer miller moore moreau müller pérez petit richter robinson rodríguez roux sánchez schmidt
    schneider schulz smith taylor thompson wagner walker weber williams wilson
""".split()

# Honorifics and salutations.
TITLES = "dear doña dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra".split()

# Words that are often capitalised, but are not part of a person's name.
FUNCTION_WORDS = """
    a an and are as at auf avec be by call con contact dans das de del den der des die du ein eine el en es est et
    for from für hello hi if in is ist it la las le les los mit nicht no of on or par para pas por pour que qui se
    sich sur that the this to un una und une von was we with y zu
""".split()
INSTITUTION_WORDS = """
    association avenue bank city college commons company corporation foundation general institute international
    licence license national public republic road school software states street united university version
""".split()

# Well-known API and access key prefixes.
KEY_PREFIXES = "aiza akia asia ghp_ gho_ github_pat_ glpat- pk_live_ sk- sk_live_ xoxb- xoxp-".split()

# Street suffixes.
STREET_WORDS = "ave avenue blvd boulevard drive lane rd road street".split()

# Keywords that typically precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel e-mail email mail mailto write".split(),
    "ip": "address client host ip login server".split(),
    "card": "amex card carte karte mastercard payment tarjeta visa".split(),
    "phone": "call fax mobile phone tel telefon teléfono téléphone".split(),
    "name": "author contact name named nom nombre patient regards signed sincerely".split()
    + TITLES,
    "secret": "api_key apikey auth bearer key passwd password secret token".split(),
    "number": "account call fax insurance mobile passport phone security ssn tel".split(),
    "birthdate": "birth birthday born dob geboren nacida nacido né née".split(),
    "address": "address adresse deliver dirección home lives living resides".split(),
}

# Keywords that typically precede a technical or business identifier.
NON_PII_KEYWORDS = "build checksum commit example hash invoice isbn md5 order release serial sha256 version".split()
