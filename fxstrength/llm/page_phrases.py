"""What the parts of a page around its main text tend to say, in four languages.

Per kind of part, one line for each of English, German, French and Spanish; phrases are parted by ``|``.
``COMMON`` holds frequent words of these languages, which tell nothing about a part.
"""

COMMON = """
the of and to in is that it was for on with as be at by this had not are but from or have an they which one you were her all she there
here now more new other would will can out up about what when who time only some may next first two your my
der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei
de la le et les des en un une du que est pour qui dans par plus pas au sur ne se ce il sont avec ou son
el los del las una por con para como más pero sus al lo este sí porque esta entre cuando muy sin sobre también
a y à i o u d l s te me am no so
""".split()

PHRASES = {
    "menu": """
Home|Contact|About us|News|Sports|Sitemap|Log in|Menu|Search|Next page|Archive|Categories
Startseite|Kontakt|Über uns|Nachrichten|Anmelden|Menü|Suche|Archiv
Accueil|Contact|À propos|Actualités|Connexion|Menu|Recherche|Plan du site
Inicio|Contacto|Quiénes somos|Noticias|Iniciar sesión|Menú|Buscar|Mapa del sitio""",
    "advert": """
Advertisement|Sponsored content|Buy now and save 50% off|Free shipping on all orders|Shop the sale today|Limited offer: order online, best price guaranteed|Cheap flights and hotels, book now|Try it free for 30 days|Click here for great deals and discounts
Anzeige|Werbung|Jetzt kaufen und sparen|Kostenloser Versand|Nur heute: Rabatt auf alles im Shop|Günstig online bestellen
Publicité|Contenu sponsorisé|Achetez maintenant|Livraison gratuite|Offre limitée : soldes et promotions en boutique
Publicidad|Contenido patrocinado|Compra ahora y ahorra|Envío gratis|Oferta limitada: descuentos en la tienda""",
    "notice": """
We use cookies to improve your experience|Accept all cookies|By continuing you agree to our use of cookies|Manage privacy settings|Please enable JavaScript in your browser|Subscribe to continue reading|You have reached your limit of free articles
Wir verwenden Cookies|Alle akzeptieren|Mit der Nutzung dieser Website stimmen Sie der Verwendung von Cookies zu|Datenschutz-Einstellungen
Nous utilisons des cookies|Tout accepter|En poursuivant votre navigation, vous acceptez les cookies|Gérer mes préférences
Utilizamos cookies|Aceptar todo|Si continúa navegando, acepta el uso de cookies|Configurar privacidad""",
    "form": """
Sign up for our newsletter|Enter your email address|Your name|Password|Submit|Subscribe|Get the latest news in your inbox|Register or log in|Send message
Newsletter abonnieren|E-Mail-Adresse eingeben|Ihr Name|Passwort|Absenden|Jetzt registrieren
Inscrivez-vous à notre newsletter|Votre adresse e-mail|Mot de passe|Envoyer|S'abonner
Suscríbete a nuestro boletín|Tu correo electrónico|Contraseña|Enviar|Regístrate""",
    "reply": """
3 comments|Leave a comment|Reply|Great article, thanks for sharing!|I totally agree with you|posted 2 hours ago|Anonymous says:|I disagree, this post is nonsense lol|Thanks, very helpful post|wrote on Monday at 10:15 pm|Log in to comment|Report|Nice read, I love your blog
Kommentare|Antworten|Toller Artikel, danke!|schrieb am|vor 2 Stunden|Da bin ich anderer Meinung|Kommentar schreiben
Commentaires|Répondre|Merci pour cet article|il y a 2 heures|Je suis d'accord avec vous|Laisser un commentaire
Comentarios|Responder|Gracias por compartir, muy buen artículo|hace 2 horas|No estoy de acuerdo contigo|Deja un comentario""",
    "side": """
Related articles|Read more|Most popular|You may also like|Share this on Facebook|Tweet|Follow us|Trending now|Recent posts|Tags|Recommended for you
Mehr zum Thema|Meistgelesen|Auch interessant|Teilen|Folgen Sie uns|Weiterlesen
À lire aussi|Les plus lus|Partager|Suivez-nous|Lire la suite
Te puede interesar|Lo más leído|Compartir|Síguenos|Leer más""",
    "footer": """
© 2024 All rights reserved|Copyright|Terms of use|Privacy policy|Imprint|Powered by WordPress|Back to top
Alle Rechte vorbehalten|Impressum|Datenschutz|Nutzungsbedingungen|Nach oben
Tous droits réservés|Mentions légales|Politique de confidentialité|Haut de page
Todos los derechos reservados|Aviso legal|Política de privacidad|Volver arriba""",
}
KINDS = {kind: [line.split("|") for line in lines.strip().split("\n")] for kind, lines in PHRASES.items()}
