"""A small labelled table for finding personal data: phrases, and values of each kind to put in their gap.

All values are invented: phone numbers from ranges kept for fiction, documentation addresses and hosts, and card
numbers that issuers publish for tests.
"""

# Kind of the value -> phrases around it. Values of kind "" are numbers that identify nobody.
PHRASES = {
    "phone": [
        "call me on _ after six", "Tel. _", "phone: _", "Phone _ or write to us", "my number is _, thanks", "_ is my mobile",
        "you can reach the office at _ (ask for Ann)", "Fax: _\nMail us", "Tel.: _ (Mo-Fr)", "Telefon _ abends", "Ruf mich an: _!",
        "appelez le _ demain", "Tél : _", "llame al _ por la tarde", "Teléfono: _", "the st. _ On. Then", "word and other _ words here",
    ],
    "email": [
        "write to _ for details", "contact: _", "Mail: _", "send it to _, please", "E-Mail an _ genügt", "écrivez à _",
        "mi correo es _", "questions? _", "words before _ and after", "author (_)",
    ],
    "ip": [
        "the server at _ is down", "host _ port 80", "IP: _", "logged in from _", "ping _ failed", "address _, gateway", "words before _ and after",
    ],
    "card": [
        "card number _", "paid with _ yesterday", "Visa _ exp. 04/27", "Kreditkarte: _", "carte _", "tarjeta _ caduca", "words before _ and after",
    ],
    "": [
        "it was built in _ by hand", "about _ people came", "order no. _", "invoice _ is due", "see page _", "costs _ in all", "on _ at noon",
        "_ items left", "version _ is out", "ISBN _", "room _", "in _, he wrote", "scored _ last night", "the total of _ words", "Nr. _",
        "Artikel _ im Lager", "en _ nacieron", "words before _ and after", "(_)", "size _ cm", "call _ times", "phone model _", "- _", "_", "id _",
    ],
}

VALUES = {
    "phone": [
        "(212) 555-0134", "212-555-0187", "212 555 0119", "212.555.0142", "555-0163", "1-800-555-0199", "(020) 7946 0018", "020 7946 0990",
        "0161 496 0000", "030 23125 014", "0049 30 23125014", "01 99 00 12 34", "01.99.00.56.78", "(0)30 23125 777", "0 800 555 0101", "(663) 555-0155",
    ],
    "email": [
        "ann.lee [at] example.org", "bob(at)example.com", "carla [at] example [dot] net", "d.smith (at) mail (dot) example (dot) com",
        "eva [at] mail.example.org", "f-9 (at) example (dot) org", "gus @ example.com", "hal42 [at] example-shop [dot] com", "ida @ mail . example . org",
    ],
    "ip": [
        "192[.]0[.]2[.]17", "198[.]51[.]100[.]4", "203[.]0[.]113[.]250", "192.0.2[.]99", "198 . 51 . 100 . 23", "203.0.113 . 9", "192(.)0(.)2(.)5", "10[.]4[.]0[.]77", "10[.]1[.]1[.]5", "172.16[.]3[.]9",
    ],
    "card": [
        "4242.4242.4242.4242", "5555/5555/5555/4444", "4000  0566  5566  5556", "3782_822463_10005", "4111 - 1111 - 1111 - 1111", "6011.1111.1111.1117",
    ],
    "": [
        "7", "42", "365", "1998", "2014-2018", "2018-06-01", "01/02/2018", "01.02.2018", "10:30", "8:15-9:45", "1,299.00", "1.299,00", "12 345", "12 345 678",
        "12,345,678", "3.14", "0.5", "1920x1080", "1.2.3", "v2.10", "978-3-16-148410-0", "52.5200, 13.4050", "10005", "734562", "7345621", "73456210",
        "734562109", "7345621098", "734562109876", "7345621098765432", "3-1", "3:2", "20-30", "100-200", "5 000", "2,5", "50%", "$40", "9 (3) 4", "1 2 3 4",
    ],
}
